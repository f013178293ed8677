-- Loaded contracts of one agency and supplier signed at most 30 days apart.
SELECT a.contract_id AS contract_id_1, b.contract_id AS contract_id_2, agency_id, supplier_id,
       a.contract_no AS contract_1, b.contract_no AS contract_2, a.signed_on AS date_1, b.signed_on AS date_2,
       a.total_value AS value_1, b.total_value AS value_2, abs(a.signed_on - b.signed_on) AS gap_days,
       coalesce(value_1, 0) < 10000 AND coalesce(value_2, 0) < 10000 AS is_split
FROM loaded_contracts a
JOIN loaded_contracts b USING (agency_id, supplier_id)
WHERE a.contract_id < b.contract_id AND gap_days <= 30
