-- Each linked pair with the names of its kinds in alphabetical order.
SELECT src, dst, list(kind ORDER BY kind) AS kinds
FROM (UNPIVOT (SELECT * EXCLUDE (n_kinds) FROM supplier_link_table) ON COLUMNS(* EXCLUDE (src, dst)) INTO NAME kind VALUE holds)
WHERE holds
GROUP BY src, dst
