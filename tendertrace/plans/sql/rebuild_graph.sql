SELECT label, node_key, name, count(other_key) AS degree
FROM graph_nodes
LEFT JOIN graph_neighbours USING (label, node_key)
GROUP BY ALL
