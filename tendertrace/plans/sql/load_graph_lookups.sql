SELECT *, if(address IS NULL, 0, count(*) OVER (PARTITION BY address) - 1) AS n_links
FROM (
    SELECT trim(c.supplier_id, ' ') AS supplier_id,
           first(supplier ORDER BY c.total_value DESC NULLS FIRST, contract_id) AS supplier,
           person_type, address, count(*) AS n_contracts, count(DISTINCT agency_id) AS n_agencies,
           coalesce(sum(c.total_value), 0)::DECIMAL(28,2) AS total_value
    FROM loaded_contracts c
    JOIN answered_suppliers s ON s.supplier_id = c.supplier_id
    GROUP BY ALL
)
