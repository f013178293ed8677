-- Every dimension id and loaded contract.
SELECT 'agency' AS label, agency_id AS node_key, agency AS name FROM agency_names
UNION ALL SELECT 'supplier', cnpj_contratada, nome_contratada FROM dim_fornecedores
UNION ALL SELECT 'method', id_modalidade::VARCHAR, nome_modalidade FROM dim_modalidades
UNION ALL SELECT 'contract', contract_id, contract_no FROM loaded_contracts
