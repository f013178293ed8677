-- Each warehouse contract once.
SELECT DISTINCT id_contrato AS contract_id, numero_contrato AS contract_no, categoria_processo AS category,
       objeto_contrato AS subject, orgao_entidade_id AS agency_id, cnpj_contratada AS supplier_id,
       id_modalidade AS method_id, valor_global AS total_value, data_assinatura AS signed_on,
       data_vigencia_inicio AS starts_on, data_vigencia_fim AS ends_on, data_publicacao AS published_on
FROM fato_contratos
