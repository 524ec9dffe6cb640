WITH amounts AS (
    SELECT donor_iso3, year, recipient_iso3, round_even(sum(commitment), 0) AS amount
    FROM flows
    WHERE contentious = 'high' AND donor_iso3 IS NOT NULL AND year IS NOT NULL AND commitment IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT donor_iso3, year,
    row_number() OVER (PARTITION BY donor_iso3, year ORDER BY amount DESC, recipient_iso3)::INT AS recipient_rank,
    recipient_iso3, amount
FROM amounts QUALIFY recipient_rank <= 10
