WITH amounts AS (
    SELECT recipient_iso3, year, donor_iso3, round_even(sum(commitment), 0) AS amount
    FROM flows WHERE donor_iso3 IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2, 3 HAVING amount > 0 AND NOT isnan(amount)
), shares AS (
    SELECT *, amount / sum(amount) OVER (PARTITION BY recipient_iso3, year) AS part FROM amounts
)
SELECT recipient_iso3, year, count(*) AS n_donors, sum(amount) AS total_amount, sum(part * part) AS concentration,
    first(donor_iso3 ORDER BY amount DESC, donor_iso3) AS top_donor, max(part) AS top_share
FROM shares GROUP BY 1, 2
