SELECT 'agency' AS src_label, agency_id AS src, 'AWARDED' AS rel, 'contract' AS dst_label, contract_id AS dst,
       origin = 'feed' AS is_new
FROM upsert_contracts
UNION ALL
SELECT 'supplier', supplier_id, 'SUPPLIED', 'contract', contract_id, origin = 'feed' FROM upsert_contracts
UNION ALL
SELECT 'contract', contract_id, 'VIA_METHOD', 'method', method_id::VARCHAR, origin = 'feed' FROM upsert_contracts
