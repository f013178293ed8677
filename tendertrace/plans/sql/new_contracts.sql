-- The first attachable feed row of each contract that is not loaded.
SELECT *
FROM typed_feed
WHERE contract_id IS NOT NULL
  AND contract_id NOT IN (SELECT contract_id FROM loaded_contracts)
  AND agency_id IN (SELECT orgao_entidade_id FROM dim_orgaos)
  AND supplier_id IN (SELECT cnpj_contratada FROM dim_fornecedores)
  AND method_id IN (SELECT id_modalidade FROM dim_modalidades)
QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY feed_id) = 1
