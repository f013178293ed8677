SELECT contract_id_1, contract_id_2, agency, supplier, contract_1, date_1, contract_2, date_2, gap_days,
       (coalesce(value_1, 0)::DECIMAL(19,2) + coalesce(value_2, 0))::DECIMAL(19,2) AS combined_value
FROM party_pairs
JOIN agency_names USING (agency_id)
JOIN supplier_ids USING (supplier_id)
