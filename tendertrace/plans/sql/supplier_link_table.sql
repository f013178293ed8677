SELECT src, dst, bool_or(kind = 1) AS same_address, bool_or(kind = 2) AS near_address,
       bool_or(kind = 3) AS corporate_group, bool_or(kind = 4) AS shared_partner, bool_or(kind = 5) AS hand_entered,
       count(*) AS n_kinds
FROM (
    SELECT src, dst, 1 AS kind FROM same_address_links
    UNION ALL SELECT src, dst, 2 FROM near_address_links
    UNION ALL SELECT src, dst, 3 FROM corporate_group_links
    UNION ALL SELECT src, dst, 4 FROM shared_partner_links
    UNION ALL SELECT src, dst, 5 FROM hand_entered_links
)
GROUP BY src, dst
