-- Every two suppliers of every tender, in both orders.
SELECT tender_id, a.supplier_id AS src, b.supplier_id AS dst, a.won AS src_won, b.won AS dst_won
FROM tender_entries a
JOIN tender_entries b USING (tender_id)
WHERE src <> dst
