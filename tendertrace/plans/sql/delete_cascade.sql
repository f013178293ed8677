WITH doomed AS (SELECT DISTINCT node_label AS label, node_key FROM delete_requests)
SELECT n.label, n.node_key, count(other_key) - count(d.node_key) AS degree, count(d.node_key) AS lost_edges
FROM graph_nodes n
LEFT JOIN graph_neighbours e ON e.label = n.label AND e.node_key = n.node_key
LEFT JOIN doomed d ON d.label = other_label AND d.node_key = other_key
WHERE NOT EXISTS (SELECT 1 FROM doomed WHERE doomed.label = n.label AND doomed.node_key = n.node_key)
GROUP BY ALL
