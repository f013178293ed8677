-- Split pairs among loaded and new contracts.
SELECT a.contract_id AS contract_id_1, b.contract_id AS contract_id_2, agency_id, supplier_id,
       abs(a.signed_on - b.signed_on) AS gap_days,
       (a.total_value::DECIMAL(19,2) + b.total_value)::DECIMAL(19,2) AS combined_value,
       (a.feed_id IS NOT NULL)::BIGINT + (b.feed_id IS NOT NULL)::BIGINT AS n_new,
       greatest(a.feed_id, b.feed_id) AS raised_by
FROM contracts_after_insert a
JOIN contracts_after_insert b USING (agency_id, supplier_id)
WHERE a.contract_id < b.contract_id AND gap_days <= 30
  AND coalesce(a.total_value, 0) < 10000 AND coalesce(b.total_value, 0) < 10000
