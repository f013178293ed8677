WITH ends AS (SELECT *, unnest([contract_id_1, contract_id_2]) AS dst FROM party_pairs)
SELECT contract_id_1, contract_id_2, 'agency' AS src_label, agency_id AS src, 'AWARDED' AS rel,
       'contract' AS dst_label, dst
FROM ends
UNION ALL
SELECT contract_id_1, contract_id_2, 'supplier', supplier_id, 'SUPPLIED', 'contract', dst FROM ends
