SELECT agency_id, owner_id, count(DISTINCT root) AS n_companies, count(*) AS n_suppliers,
       sum(s.n_contracts)::BIGINT AS n_contracts, sum(s.total_value)::DECIMAL(28,2) AS total_value,
       sum(s.total_value) / nullif(agency_total, 0) AS share
FROM sales s
JOIN ultimate_owners USING (supplier_id)
JOIN supplier_ids USING (supplier_id)
GROUP BY agency_id, owner_id, agency_total
HAVING n_companies > 1
