-- The least number of address links for each path request that has an answer.
WITH RECURSIVE arcs AS (
    SELECT src, dst FROM address_network UNION ALL SELECT dst, src FROM address_network
), reached(origin, node, hops) USING KEY (origin, node) AS (
    SELECT DISTINCT supplier_id, supplier_id, 0::BIGINT
    FROM audit_requests
    WHERE kind = 'path' AND supplier_id IN (SELECT cnpj_contratada FROM dim_fornecedores)
    UNION ALL
    SELECT DISTINCT r.origin, dst, r.hops + 1
    FROM reached r
    JOIN arcs ON src = r.node
    WHERE NOT EXISTS (SELECT 1 FROM recurring.reached seen WHERE seen.origin = r.origin AND seen.node = dst)
)
SELECT request_id, supplier_id, target_id, hops
FROM audit_requests
JOIN reached ON origin = supplier_id AND node = target_id
WHERE kind = 'path'
