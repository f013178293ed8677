-- The contracts whose three parties are in the dimensions.
SELECT *
FROM distinct_contracts
WHERE agency_id IN (SELECT orgao_entidade_id FROM dim_orgaos)
  AND supplier_id IN (SELECT cnpj_contratada FROM dim_fornecedores)
  AND method_id IN (SELECT id_modalidade FROM dim_modalidades)
