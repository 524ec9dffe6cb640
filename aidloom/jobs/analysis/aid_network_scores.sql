WITH RECURSIVE links AS (
    SELECT donor_iso3, recipient_iso3, sum(commitment) AS weight
    FROM flows WHERE donor_iso3 IS NOT NULL GROUP BY 1, 2 HAVING weight > 0 AND NOT isnan(weight)
), arcs AS (
    SELECT 'donor' AS node_role, donor_iso3 AS code, 'recipient' AS to_role, recipient_iso3 AS to_code,
        weight / sum(weight) OVER (PARTITION BY donor_iso3) AS part
    FROM links
    UNION ALL
    SELECT 'recipient', recipient_iso3, 'donor', donor_iso3, weight / sum(weight) OVER (PARTITION BY recipient_iso3)
    FROM links
), scores AS (
    SELECT 0 AS iteration, node_role, code, count(*) OVER () AS n, 1 / n AS score
    FROM (SELECT DISTINCT node_role, code FROM arcs)
    UNION ALL
    SELECT iteration + 1, to_role, to_code, n, 0.15::DOUBLE / n + 0.85 * sum(score * part)
    FROM scores JOIN arcs USING (node_role, code) WHERE iteration < 20 GROUP BY 1, 2, 3, 4
)
SELECT node_role, code, score FROM scores WHERE iteration = 20
