SELECT agency_id, supplier_id, d.signed_on, count(*) AS n_contracts,
       coalesce(sum(total_value), 0)::DECIMAL(28,2) AS window_value
FROM (SELECT DISTINCT agency_id, supplier_id, signed_on FROM small_contracts) d
JOIN small_contracts c USING (agency_id, supplier_id)
WHERE d.signed_on - c.signed_on BETWEEN 0 AND 30
GROUP BY ALL
HAVING window_value > 10000
