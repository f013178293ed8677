SELECT contract_id, category, subject, agency, legal_name AS supplier, nome_modalidade AS method, total_value, signed_on
FROM loaded_contracts
JOIN agency_names USING (agency_id)
JOIN supplier_ids USING (supplier_id)
JOIN dim_modalidades ON id_modalidade = method_id
