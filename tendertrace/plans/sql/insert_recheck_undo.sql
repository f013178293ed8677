SELECT agency_id, n_inserted, count(*) FILTER (n_new = 0) AS pairs_before, count(n_new) AS pairs_after,
       count(*) FILTER (n_new = 0) AS pairs_undone
FROM (SELECT agency_id, count(*) AS n_inserted FROM new_contracts GROUP BY agency_id)
LEFT JOIN split_pairs_after_insert USING (agency_id)
GROUP BY ALL
