WITH small AS (
    SELECT * FROM distinct_contracts JOIN subject_words USING (contract_id) WHERE coalesce(total_value, 0) < 10000
)
SELECT a.contract_id AS contract_id_1, b.contract_id AS contract_id_2, agency_id,
       abs(a.signed_on - b.signed_on) AS gap_days,
       len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS similarity
FROM small a
JOIN small b USING (agency_id)
WHERE a.contract_id < b.contract_id AND a.supplier_id <> b.supplier_id
  AND CASE WHEN gap_days <= 30 THEN similarity >= 0.8 END
