WITH verdicts AS (
    SELECT supplier_id, arg_max(outcome, audit_id) AS verdict
    FROM audit_outcomes
    JOIN supplier_ids USING (supplier_id)
    WHERE outcome IN ('confirmed', 'cleared')
    GROUP BY supplier_id
), flags AS (
    SELECT kind AS detector, unnest([src, dst]) AS supplier_id FROM (SELECT src, dst, unnest(kinds) AS kind FROM link_kinds)
    UNION SELECT 'repeat_contract_pairs', supplier_id FROM party_pairs
    UNION SELECT 'split_purchase_pairs', supplier_id FROM party_pairs WHERE is_split
    UNION SELECT 'bid_rotation', unnest([src, dst]) FROM bid_rotation
    UNION SELECT 'cover_bidders', unnest([winner_id, cover_id]) FROM cover_bidders
), detectors AS (
    SELECT unnest(['same_address', 'near_address', 'corporate_group', 'shared_partner', 'hand_entered',
                   'repeat_contract_pairs', 'split_purchase_pairs', 'bid_rotation', 'cover_bidders']) AS detector
)
SELECT detector, count(supplier_id) AS n_flagged, count(*) FILTER (verdict = 'confirmed') AS n_confirmed,
       count(*) FILTER (verdict = 'cleared') AS n_cleared, n_confirmed / nullif(n_confirmed + n_cleared, 0) AS hit_rate,
       n_confirmed / (SELECT nullif(count(*), 0) FROM verdicts WHERE verdict = 'confirmed') AS recall
FROM detectors
LEFT JOIN (SELECT detector, supplier_id FROM flags JOIN supplier_ids USING (supplier_id)) USING (detector)
LEFT JOIN verdicts USING (supplier_id)
GROUP BY detector
