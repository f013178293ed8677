SELECT src AS winner_id, dst AS cover_id, count(*) AS n_shared, count(*) FILTER (src_won) AS n_won, cover_tenders,
       n_shared / cover_tenders AS overlap
FROM tender_meetings
JOIN (SELECT supplier_id AS dst, count(*) AS cover_tenders FROM tender_entries GROUP BY supplier_id) USING (dst)
GROUP BY src, dst, cover_tenders
HAVING n_won >= 3 AND NOT bool_or(dst_won)
