SELECT label, node_key, count(*) AS n_rows
FROM (
    SELECT 'agency' AS label, orgao_entidade_id AS node_key FROM dim_orgaos
    UNION ALL SELECT 'supplier', trim(cnpj_contratada, ' ') FROM dim_fornecedores
    UNION ALL SELECT 'method', id_modalidade::VARCHAR FROM dim_modalidades
    UNION ALL SELECT 'contract', id_contrato FROM fato_contratos
    UNION ALL SELECT 'contract', id_contrato FROM contract_feed
)
WHERE node_key IS NOT NULL
GROUP BY ALL
HAVING n_rows > 1
