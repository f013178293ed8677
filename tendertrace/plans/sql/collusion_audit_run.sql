WITH tenders AS (
    SELECT tender_id, min(agency_id) AS agency_id, min(held_on) AS held_on FROM bids GROUP BY tender_id
), prices AS (
    SELECT tender_id, min(bid_value) AS price FROM bids WHERE won AND supplier_id IS NOT NULL GROUP BY tender_id, supplier_id
), signs AS (
    SELECT tender_id, 'linked' AS sign FROM linked_bidders
    UNION ALL SELECT tender_id, 'common_owner' FROM common_owner_bidders
    UNION ALL SELECT tender_id, 'rotation' FROM tender_meetings JOIN bid_rotation USING (src, dst)
              JOIN tenders USING (tender_id) WHERE src_won <> dst_won AND held_on IS NOT NULL
    UNION ALL SELECT tender_id, 'cover' FROM tender_meetings JOIN cover_bidders ON src = winner_id AND dst = cover_id
              WHERE src_won
)
SELECT tender_id, agency_id, held_on, bool_or(sign = 'linked') AS linked, bool_or(sign = 'common_owner') AS common_owner,
       bool_or(sign = 'rotation') AS rotation, bool_or(sign = 'cover') AS cover, awarded_value
FROM signs
JOIN tenders USING (tender_id)
LEFT JOIN (SELECT tender_id, sum(price)::DECIMAL(28,2) AS awarded_value FROM prices GROUP BY tender_id) USING (tender_id)
GROUP BY ALL
