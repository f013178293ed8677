-- Each agency's first unit by name and code.
SELECT orgao_entidade_id AS agency_id, nome_orgao AS agency, codigo_unidade AS unit_code
FROM dim_orgaos
QUALIFY row_number() OVER (PARTITION BY agency_id ORDER BY agency NULLS LAST, unit_code NULLS LAST) = 1
