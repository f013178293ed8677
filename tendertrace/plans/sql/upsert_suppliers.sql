WITH early AS (SELECT supplier_id FROM loaded_contracts WHERE published_on < DATE '2025-01-01')
SELECT supplier_id, supplier, address, 'lookup' AS created_by
FROM answered_suppliers
WHERE supplier_id IN (SELECT supplier_id FROM early)
UNION ALL
SELECT supplier_id, supplier, address, 'registry'
FROM enrich_addresses
WHERE supplier_id IN (SELECT supplier_id FROM loaded_contracts EXCEPT SELECT supplier_id FROM early)
