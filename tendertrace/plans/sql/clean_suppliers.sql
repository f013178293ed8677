SELECT s.supplier_id AS raw_id, trim(s.supplier_id, ' ') AS supplier_id, tax_digits, person_type, legal_name AS name
FROM supplier_ids s
