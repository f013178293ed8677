SELECT c.* REPLACE (combined_value::DECIMAL(19,2) AS combined_value), root
FROM close_contracts c
JOIN corporate_group_links ON src = least(supplier_id_1, supplier_id_2) AND dst = greatest(supplier_id_1, supplier_id_2)
