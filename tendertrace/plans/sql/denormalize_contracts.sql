SELECT id_contrato AS contract_id, numero_contrato AS contract_no, objeto_contrato AS subject,
       valor_global AS total_value, data_assinatura AS signed_on, orgao_entidade_id AS agency_id,
       nome_orgao AS agency, codigo_unidade AS unit_code, nome_unidade AS unit_name, cnpj_contratada AS supplier_id,
       nome_contratada AS supplier, id_modalidade AS method_id, nome_modalidade AS method
FROM fato_contratos
JOIN dim_orgaos USING (orgao_entidade_id)
JOIN dim_fornecedores USING (cnpj_contratada)
JOIN dim_modalidades USING (id_modalidade)
