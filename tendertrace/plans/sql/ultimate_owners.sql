WITH RECURSIVE above(root, company, height) USING KEY (root, company) AS (
    SELECT DISTINCT root, root, 0::BIGINT FROM supplier_ids WHERE root IS NOT NULL
    UNION ALL
    SELECT DISTINCT a.root, left(partner_id, 8), a.height + 1
    FROM above a
    JOIN partners ON cnpj_basico = a.company
    WHERE regexp_full_match(partner_id, '[0-9]{14}')
      AND NOT EXISTS (SELECT 1 FROM recurring.above b WHERE b.root = a.root AND b.company = left(partner_id, 8))
)
SELECT supplier_id, partner_id AS owner_id, min(height) + 1 AS depth
FROM supplier_ids
JOIN above USING (root)
JOIN partners ON cnpj_basico = company
WHERE regexp_full_match(partner_id, '[0-9]{11}')
GROUP BY ALL
