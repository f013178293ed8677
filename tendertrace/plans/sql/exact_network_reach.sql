-- What approx_network_reach estimates.
WITH RECURSIVE walks(supplier_id, reached, hops) AS (
    SELECT src, dst, 1 FROM supplier_arcs
    UNION
    SELECT supplier_id, dst, hops + 1 FROM walks JOIN supplier_arcs ON src = reached WHERE hops < 3
)
SELECT supplier_id, count(DISTINCT reached) FILTER (hops = 1) AS n_links,
       count(DISTINCT reached) FILTER (hops <= 2) AS within_2, count(DISTINCT reached) AS within_3
FROM walks
WHERE reached <> supplier_id
GROUP BY supplier_id
