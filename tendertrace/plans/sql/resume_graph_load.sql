WITH batched AS (
    SELECT *, coalesce(year(published_on), 1000000) AS turn FROM loaded_contracts
), stored_at AS (
    SELECT supplier_id, min(turn) AS turn FROM batched GROUP BY supplier_id
), additions AS (
    SELECT 'contract' AS kind, turn FROM batched
    UNION ALL SELECT 'agency', min(turn) FROM batched GROUP BY agency_id
    UNION ALL SELECT 'method', min(turn) FROM batched GROUP BY method_id
    UNION ALL SELECT 'supplier', turn FROM stored_at
    UNION ALL
    SELECT 'link', greatest(a.turn, b.turn)
    FROM same_address_links
    JOIN stored_at a ON a.supplier_id = src
    JOIN stored_at b ON b.supplier_id = dst
)
SELECT if(turn = 1000000, 'undated', turn::VARCHAR) AS batch,
       count(*) FILTER (kind = 'contract') AS new_contracts, count(*) FILTER (kind = 'agency') AS new_agencies,
       count(*) FILTER (kind = 'supplier') AS new_suppliers, count(*) FILTER (kind = 'method') AS new_methods,
       count(*) FILTER (kind = 'link') AS new_links
FROM additions
GROUP BY turn
