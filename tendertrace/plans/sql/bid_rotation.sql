WITH duels AS (
    SELECT src, dst, src_won, lag(src_won) OVER (PARTITION BY src, dst ORDER BY held_on, tender_id) AS won_before
    FROM tender_meetings
    JOIN shared_partner_links USING (src, dst)
    JOIN (SELECT tender_id, min(held_on) AS held_on FROM bids GROUP BY tender_id) USING (tender_id)
    WHERE src_won <> dst_won AND held_on IS NOT NULL
)
SELECT src, dst, count(*) AS n_tenders, count(*) FILTER (src_won) AS src_wins,
       count(*) FILTER (src_won <> won_before) AS n_switches, n_switches / (n_tenders - 1) AS switch_rate
FROM duels
GROUP BY src, dst
HAVING n_tenders >= 3 AND switch_rate >= 0.5
