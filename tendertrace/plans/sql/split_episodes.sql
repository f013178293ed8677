WITH pauses AS (
    SELECT *, signed_on - lag(signed_on) OVER (PARTITION BY agency_id, supplier_id ORDER BY signed_on) AS pause
    FROM small_contracts
), numbered AS (
    SELECT *, count(*) FILTER (pause > 30) OVER (PARTITION BY agency_id, supplier_id ORDER BY signed_on) AS episode
    FROM pauses
)
SELECT agency_id, supplier_id, min(signed_on) AS first_signed, max(signed_on) AS last_signed, count(*) AS n_contracts,
       coalesce(sum(n.total_value), 0)::DECIMAL(28,2) AS total_value,
       coalesce(sum(n.total_value), 0) > 10000 AS over_threshold
FROM numbered n
GROUP BY agency_id, supplier_id, episode
HAVING n_contracts > 1
