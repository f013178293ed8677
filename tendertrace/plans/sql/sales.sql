-- What each supplier sold to each agency, and the agency's whole spending.
SELECT agency_id, supplier_id, count(*) AS n_contracts, coalesce(sum(c.total_value), 0)::DECIMAL(28,2) AS total_value,
       (sum(coalesce(sum(c.total_value), 0)) OVER (PARTITION BY agency_id))::DECIMAL(28,2) AS agency_total
FROM loaded_contracts c
GROUP BY agency_id, supplier_id
