SELECT contract_id_1, contract_id_2, supplier, agency, contract_1, value_1, contract_2, value_2, gap_days,
       (value_1::DECIMAL(19,2) + value_2)::DECIMAL(19,2) AS combined_value
FROM party_pairs
JOIN agency_names USING (agency_id)
JOIN supplier_ids USING (supplier_id)
WHERE is_split
