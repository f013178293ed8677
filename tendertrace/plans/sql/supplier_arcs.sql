-- Links of every kind, in both directions.
SELECT src, dst FROM supplier_link_table
UNION ALL
SELECT dst, src FROM supplier_link_table
