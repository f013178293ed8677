SELECT tender_id, n_bidders, count(*) // 2 AS n_linked_pairs, count(DISTINCT src) AS n_linked_bidders,
       bool_or(src_won) AS linked_winner, n_linked_bidders = n_bidders AS all_linked
FROM tender_meetings
JOIN supplier_arcs USING (src, dst)
JOIN (SELECT tender_id, count(*) AS n_bidders FROM tender_entries GROUP BY tender_id) USING (tender_id)
GROUP BY tender_id, n_bidders
