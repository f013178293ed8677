SELECT f.feed_id, f.contract_id,
       CASE WHEN f.contract_id IS NULL THEN 'no_id'
            WHEN NOT EXISTS (SELECT 1 FROM dim_orgaos WHERE orgao_entidade_id = f.agency_id) THEN 'unknown_agency'
            WHEN NOT EXISTS (SELECT 1 FROM dim_fornecedores WHERE cnpj_contratada = f.supplier_id)
                THEN 'unknown_supplier'
            WHEN NOT EXISTS (SELECT 1 FROM dim_modalidades WHERE id_modalidade = f.method_id) THEN 'unknown_method'
            WHEN n.feed_id IS NULL THEN 'duplicate'
            ELSE 'inserted' END AS outcome,
       n.signed_on
FROM typed_feed f
LEFT JOIN new_contracts n ON n.feed_id = f.feed_id
