SELECT contract_id, agency_id, agency, unit_code, supplier_id, s.supplier, person_type, address, method_id,
       nome_modalidade AS method, subject, coalesce(total_value, 0)::DECIMAL(18,2) AS total_value, signed_on,
       (SELECT count(*)
        FROM enrich_addresses other
        WHERE other.address = e.address AND other.supplier_id <> e.supplier_id
          AND other.supplier_id IN (SELECT supplier_id FROM loaded_contracts)) AS n_links
FROM loaded_contracts
JOIN agency_names USING (agency_id)
JOIN supplier_ids s USING (supplier_id)
JOIN enrich_addresses e USING (supplier_id)
JOIN dim_modalidades ON id_modalidade = method_id
