WITH versions AS (
    SELECT DISTINCT contract_id, agency_id, supplier_id, signed_on, total_value
    FROM typed_feed
    WHERE received_at::DATE - signed_on BETWEEN 0 AND 90 AND coalesce(total_value, 0) < 10000
)
SELECT a.contract_id AS contract_id_1, b.contract_id AS contract_id_2, agency_id, supplier_id,
       a.signed_on AS signed_on_1, b.signed_on AS signed_on_2, a.total_value AS total_value_1,
       b.total_value AS total_value_2, (a.total_value::DECIMAL(19,2) + b.total_value)::DECIMAL(19,2) AS combined_value
FROM versions a
JOIN versions b USING (agency_id, supplier_id)
WHERE a.contract_id < b.contract_id AND abs(a.signed_on - b.signed_on) <= 30
