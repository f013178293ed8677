SELECT contract_id,
       CASE WHEN agency_id IS NULL THEN 'missing'
            WHEN agency_id IN (SELECT orgao_entidade_id FROM dim_orgaos) THEN 'ok'
            ELSE 'unknown' END AS agency_status,
       CASE WHEN supplier_id IS NULL THEN 'missing'
            WHEN supplier_id IN (SELECT cnpj_contratada FROM dim_fornecedores) THEN 'ok'
            ELSE 'unknown' END AS supplier_status,
       CASE WHEN method_id IS NULL THEN 'missing'
            WHEN method_id IN (SELECT id_modalidade FROM dim_modalidades) THEN 'ok'
            ELSE 'unknown' END AS method_status,
       total_value
FROM distinct_contracts
WHERE contract_id NOT IN (SELECT contract_id FROM loaded_contracts)
