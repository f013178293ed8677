WITH centres AS (
    SELECT 'agency' AS centre_label, agency_id AS centre_key FROM audit_requests WHERE kind = 'network'
    UNION SELECT 'supplier', supplier_id FROM audit_requests WHERE kind = 'network'
), around AS (
    SELECT * FROM centres JOIN loaded_contracts ON centre_label = 'agency' AND centre_key = agency_id
    UNION ALL
    SELECT * FROM centres JOIN loaded_contracts ON centre_label = 'supplier' AND centre_key = supplier_id
), touched AS (
    SELECT centre_label, centre_key, supplier_id FROM around
    UNION SELECT centre_label, centre_key, centre_key FROM centres WHERE centre_label = 'supplier'
)
SELECT centre_label, centre_key, agency_id AS src, 'AWARDED' AS rel, contract_id AS dst FROM around
UNION SELECT centre_label, centre_key, supplier_id, 'SUPPLIED', contract_id FROM around
UNION SELECT centre_label, centre_key, contract_id, 'VIA_METHOD', method_id::VARCHAR FROM around
UNION SELECT centre_label, centre_key, src, 'LINKED', dst FROM touched JOIN address_network ON src = supplier_id
UNION SELECT centre_label, centre_key, src, 'LINKED', dst FROM touched JOIN address_network ON dst = supplier_id
