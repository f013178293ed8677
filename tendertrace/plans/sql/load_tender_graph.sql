WITH dated AS (
    SELECT *, min(held_on) OVER (PARTITION BY tender_id) AS dated_on FROM bids
)
SELECT supplier_id AS src, 'ENTERED' AS rel, tender_id AS dst, dated_on, min(bid_value) AS best_bid,
       bool_or(coalesce(won, false)) AS won
FROM dated
WHERE supplier_id IN (SELECT cnpj_contratada FROM dim_fornecedores)
GROUP BY ALL
UNION ALL
SELECT min(agency_id), 'HELD', tender_id, dated_on, NULL, NULL
FROM dated
WHERE agency_id IN (SELECT orgao_entidade_id FROM dim_orgaos)
GROUP BY tender_id, dated_on
UNION ALL
SELECT partner_id, 'PARTNER_OF', supplier_id, min(joined_on), NULL, NULL
FROM partners
JOIN supplier_ids ON cnpj_basico = root
WHERE partner_id <> ''
GROUP BY partner_id, supplier_id
