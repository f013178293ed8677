-- Every contract edge and hand-entered link, once from each end.
WITH edges(label, node_key, other_label, other_key) AS (
    SELECT 'contract', contract_id, 'agency', agency_id FROM loaded_contracts
    UNION ALL SELECT 'contract', contract_id, 'supplier', supplier_id FROM loaded_contracts
    UNION ALL SELECT 'contract', contract_id, 'method', method_id::VARCHAR FROM loaded_contracts
    UNION ALL SELECT 'supplier', src, 'supplier', dst FROM hand_entered_links
)
SELECT * FROM edges
UNION ALL SELECT other_label, other_key, label, node_key FROM edges
