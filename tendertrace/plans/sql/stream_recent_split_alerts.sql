WITH timely AS (
    SELECT *
    FROM typed_feed
    WHERE contract_id IS NOT NULL AND agency_id IS NOT NULL AND supplier_id IS NOT NULL
      AND received_at::DATE - signed_on BETWEEN 0 AND 90
    QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY feed_id) = 1
)
SELECT a.contract_id AS contract_id_1, b.contract_id AS contract_id_2, agency_id, supplier_id,
       abs(a.signed_on - b.signed_on) AS gap_days,
       (a.total_value::DECIMAL(19,2) + b.total_value)::DECIMAL(19,2) AS combined_value
FROM timely a
JOIN timely b USING (agency_id, supplier_id)
WHERE a.contract_id < b.contract_id AND gap_days <= 30
  AND coalesce(a.total_value, 0) < 10000 AND coalesce(b.total_value, 0) < 10000
