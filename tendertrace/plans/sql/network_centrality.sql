WITH RECURSIVE arcs(label, node_key, other_label, other_key, weight) AS (
    SELECT 'agency', agency_id, 'supplier', supplier_id, n_contracts FROM sales
    UNION ALL SELECT 'supplier', supplier_id, 'agency', agency_id, n_contracts FROM sales
), nodes AS (
    SELECT label, node_key, sum(weight)::BIGINT AS n_contracts, count(*) OVER () AS n
    FROM arcs
    GROUP BY label, node_key
), scores(step, label, node_key, score) AS (
    SELECT 0, label, node_key, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, other_label, other_key, 0.15 / n + 0.85 * sum(score * weight / n_contracts)
    FROM scores
    JOIN arcs USING (label, node_key)
    JOIN nodes USING (label, node_key)
    WHERE step < 20
    GROUP BY step, other_label, other_key, n
)
SELECT label, node_key, n_contracts, score FROM scores JOIN nodes USING (label, node_key) WHERE step = 20
