-- The feed with real dates.
SELECT feed_id, received_at, id_contrato AS contract_id, orgao_entidade_id AS agency_id,
       cnpj_contratada AS supplier_id, id_modalidade AS method_id, valor_global AS total_value,
       CASE WHEN regexp_full_match(data_assinatura, '\d{4}-\d\d-\d\d') AND data_assinatura >= '0001'
            THEN try_cast(data_assinatura AS DATE) END AS signed_on,
       CASE WHEN regexp_full_match(data_vigencia_inicio, '\d{4}-\d\d-\d\d') AND data_vigencia_inicio >= '0001'
            THEN try_cast(data_vigencia_inicio AS DATE) END AS starts_on,
       CASE WHEN regexp_full_match(data_vigencia_fim, '\d{4}-\d\d-\d\d') AND data_vigencia_fim >= '0001'
            THEN try_cast(data_vigencia_fim AS DATE) END AS ends_on,
       CASE WHEN regexp_full_match(data_publicacao, '\d{4}-\d\d-\d\d') AND data_publicacao >= '0001'
            THEN try_cast(data_publicacao AS DATE) END AS published_on
FROM contract_feed
