SELECT contract_id_1, contract_id_2, agency_id, supplier_id, gap_days,
       len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS similarity
FROM party_pairs
JOIN subject_words a ON a.contract_id = contract_id_1
JOIN subject_words b ON b.contract_id = contract_id_2
WHERE is_split AND similarity >= 0.5
