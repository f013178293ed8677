WITH RECURSIVE reached(supplier_id, hops, nearest_flagged) USING KEY (supplier_id) AS (
    SELECT DISTINCT supplier_id, 0::BIGINT, supplier_id
    FROM party_pairs
    WHERE is_split AND value_1::DECIMAL(19,2) + value_2 > 10000
    UNION ALL
    SELECT dst, min(hops) + 1, min(nearest_flagged)
    FROM reached
    JOIN supplier_arcs ON src = supplier_id
    WHERE dst NOT IN (SELECT supplier_id FROM recurring.reached)
    GROUP BY dst
)
SELECT * FROM reached
