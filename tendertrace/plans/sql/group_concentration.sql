SELECT agency_id, root, count(*) AS n_suppliers, sum(s.n_contracts)::BIGINT AS n_contracts,
       sum(s.total_value)::DECIMAL(28,2) AS total_value,
       sum(s.total_value) / nullif(agency_total, 0) AS group_share,
       max(s.total_value) / nullif(agency_total, 0) AS largest_share
FROM sales s
JOIN supplier_ids USING (supplier_id)
WHERE root IS NOT NULL
GROUP BY agency_id, root, agency_total
HAVING n_suppliers > 1
