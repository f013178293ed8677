SELECT supplier_id, supplier, r.tax_digits IS NOT NULL AS in_registry, address
FROM supplier_ids s
LEFT JOIN registry_addresses r ON r.tax_digits = s.tax_digits
