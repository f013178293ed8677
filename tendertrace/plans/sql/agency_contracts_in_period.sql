SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY total_value DESC NULLS FIRST, contract_id) AS position,
       contract_id, contract_no, total_value, signed_on
FROM audit_requests
JOIN loaded_contracts USING (agency_id)
WHERE kind = 'period' AND signed_on BETWEEN coalesce(date_from, signed_on) AND coalesce(date_to, signed_on)
