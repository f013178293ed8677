SELECT report, n_rows, coalesce(total, 0)::DECIMAL(28,2) AS total
FROM (
    SELECT 'agency_contracts' AS report, count(*) AS n_rows, sum(total_value) AS total FROM agency_contracts
    UNION ALL SELECT 'agency_supplier_totals', count(*), sum(total_value) FROM agency_supplier_totals
    UNION ALL SELECT 'multi_agency_suppliers', count(*), sum(n_agencies)::BIGINT FROM multi_agency_suppliers
    UNION ALL SELECT 'linked_suppliers_common_agency', count(*), count(*) FROM linked_suppliers_common_agency
    UNION ALL SELECT 'shortest_supplier_path', count(*), sum(hops)::BIGINT FROM path_lengths
    UNION ALL SELECT 'repeat_contract_pairs', count(*), sum(combined_value) FROM repeat_contract_pairs
    UNION ALL SELECT 'split_purchase_pairs', count(*), sum(combined_value) FROM split_purchase_pairs
)
