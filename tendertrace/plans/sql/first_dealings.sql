-- The contract with which each agency and supplier began; feed_id is null if it was a loaded one.
SELECT agency_id, supplier_id, contract_id, feed_id
FROM contracts_after_insert
QUALIFY row_number() OVER (PARTITION BY agency_id, supplier_id ORDER BY feed_id NULLS FIRST) = 1
