SELECT *, rank() OVER (PARTITION BY agency_id ORDER BY total_value DESC) AS position
FROM (
    SELECT agency_id, supplier, count(*) AS n_contracts, coalesce(sum(total_value), 0)::DECIMAL(28,2) AS total_value
    FROM loaded_contracts
    JOIN supplier_ids USING (supplier_id)
    GROUP BY ALL
)
