SELECT contract_id, feed_id, agency_id, supplier_id, method_id, total_value, signed_on, published_on
FROM new_contracts
