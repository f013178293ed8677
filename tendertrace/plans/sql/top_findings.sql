SELECT 'split_pair' AS finding, row_number() OVER (ORDER BY gap_days, contract_id_1, contract_id_2) AS position,
       supplier_id, supplier, agency_id, contract_id_1, contract_id_2, gap_days AS measure
FROM party_pairs
JOIN supplier_ids USING (supplier_id)
WHERE is_split
QUALIFY position <= 20
UNION ALL
SELECT 'multi_agency', row_number() OVER (ORDER BY n_agencies DESC, supplier_id) AS position,
       supplier_id, supplier, NULL, NULL, NULL, n_agencies
FROM multi_agency_suppliers
QUALIFY position <= 20
