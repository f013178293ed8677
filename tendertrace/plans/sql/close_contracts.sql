-- Small contracts of one agency signed at most 30 days apart, whatever their suppliers.
SELECT a.contract_id AS contract_id_1, b.contract_id AS contract_id_2, a.agency_id,
       a.supplier_id AS supplier_id_1, b.supplier_id AS supplier_id_2,
       abs(a.signed_on - b.signed_on) AS gap_days,
       a.total_value::DECIMAL(19,2) + b.total_value AS combined_value
FROM small_contracts a
JOIN small_contracts b ON a.agency_id = b.agency_id AND a.contract_id < b.contract_id
WHERE gap_days <= 30
