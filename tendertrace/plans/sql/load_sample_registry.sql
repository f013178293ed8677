SELECT contract_id, agency_id, agency, supplier_id, s.supplier, person_type, address, method_id,
       coalesce(total_value, 0)::DECIMAL(18,2) AS total_value, signed_on,
       (SELECT count(*)
        FROM enrich_addresses other
        WHERE other.address = e.address AND other.supplier_id <> e.supplier_id
          AND other.supplier_id IN (SELECT supplier_id FROM audit_sample)) AS n_links
FROM audit_sample
JOIN agency_names USING (agency_id)
JOIN supplier_ids s USING (supplier_id)
JOIN enrich_addresses e USING (supplier_id)
