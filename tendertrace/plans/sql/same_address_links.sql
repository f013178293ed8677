SELECT a.supplier_id AS src, b.supplier_id AS dst, a.address
FROM enrich_addresses a
JOIN enrich_addresses b ON a.address = b.address AND a.supplier_id < b.supplier_id
