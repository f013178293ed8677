WITH seats AS (
    SELECT DISTINCT supplier_id, root, partner_id
    FROM supplier_ids
    JOIN partners ON cnpj_basico = root
    WHERE partner_id <> ''
)
SELECT a.supplier_id AS src, b.supplier_id AS dst, count(*) AS n_partners
FROM seats a
JOIN seats b USING (partner_id)
WHERE a.supplier_id < b.supplier_id AND a.root <> b.root
GROUP BY ALL
