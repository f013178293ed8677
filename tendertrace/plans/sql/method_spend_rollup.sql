SELECT ['agency_method', 'agency', 'method', 'all'][grouping(agency_id, method_id) + 1] AS level, agency_id, method_id,
       count(*) AS n_contracts, count(DISTINCT supplier_id) AS n_suppliers,
       coalesce(sum(c.total_value), 0)::DECIMAL(28,2) AS total_value,
       count(*) FILTER (coalesce(c.total_value, 0) < 10000) AS n_under,
       count(*) FILTER (c.total_value >= 9000 AND c.total_value < 10000) AS n_just_under,
       count(*) FILTER (c.total_value >= 10000 AND c.total_value < 11000) AS n_just_over
FROM loaded_contracts c
GROUP BY CUBE (agency_id, method_id)
HAVING n_contracts > 0
