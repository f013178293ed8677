SELECT tender_id, owner_id, count(DISTINCT root) AS n_companies, count(*) AS n_owned_bidders,
       max(depth) AS max_depth, bool_or(won) AS owner_won, n_bidders
FROM tender_entries
JOIN ultimate_owners USING (supplier_id)
JOIN supplier_ids USING (supplier_id)
JOIN (SELECT tender_id, count(*) AS n_bidders FROM tender_entries GROUP BY tender_id) USING (tender_id)
GROUP BY tender_id, owner_id, n_bidders
HAVING n_companies > 1
