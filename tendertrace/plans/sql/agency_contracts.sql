SELECT agency_id, agency,
       row_number() OVER (PARTITION BY agency_id ORDER BY total_value DESC NULLS FIRST, contract_id) AS position,
       contract_id, contract_no, subject, total_value, signed_on
FROM loaded_contracts
JOIN agency_names USING (agency_id)
