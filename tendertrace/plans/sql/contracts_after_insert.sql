-- Loaded and new contracts; feed_id is null for the loaded ones.
SELECT contract_id, agency_id, supplier_id, total_value, signed_on, feed_id FROM new_contracts
UNION ALL
SELECT contract_id, agency_id, supplier_id, total_value, signed_on, NULL FROM loaded_contracts
