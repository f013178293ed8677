-- Each supplier under its legal name, at its looked-up address.
SELECT supplier_id, legal_name AS supplier, person_type, s.tax_digits, address
FROM supplier_ids s
LEFT JOIN payload_addresses p ON p.tax_digits = s.tax_digits AND person_type = 'PJ'
