SELECT supplier_id, supplier, count(DISTINCT agency_id) AS n_agencies
FROM loaded_contracts
JOIN supplier_ids USING (supplier_id)
GROUP BY ALL
HAVING n_agencies > 1
