SELECT DISTINCT a.supplier AS supplier_a, b.supplier AS supplier_b, a.address, agency AS common_agency
FROM linked_at_agency
JOIN agency_names USING (agency_id)
JOIN enrich_addresses a ON a.supplier_id = src
JOIN enrich_addresses b ON b.supplier_id = dst
