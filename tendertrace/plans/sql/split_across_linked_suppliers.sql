SELECT c.* REPLACE (combined_value::DECIMAL(19,2) AS combined_value)
FROM close_contracts c
JOIN address_network ON src = least(supplier_id_1, supplier_id_2) AND dst = greatest(supplier_id_1, supplier_id_2)
