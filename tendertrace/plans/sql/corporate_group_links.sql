SELECT a.supplier_id AS src, b.supplier_id AS dst, root, a.tax_digits = b.tax_digits AS same_branch
FROM supplier_ids a
JOIN supplier_ids b USING (root)
WHERE a.supplier_id < b.supplier_id
