SELECT tax_digits, r.address AS registry_address, p.address AS lookup_address,
       CASE WHEN r.address IS NULL AND p.address IS NULL THEN 'neither'
            WHEN p.address IS NULL THEN 'registry_only'
            WHEN r.address IS NULL THEN 'lookup_only'
            WHEN r.address = p.address THEN 'equal'
            WHEN regexp_extract_all(strip_accents(lower(r.address)), '[a-z0-9]+')
               = regexp_extract_all(strip_accents(lower(p.address)), '[a-z0-9]+') THEN 'spelling'
            ELSE 'different' END AS verdict
FROM (SELECT DISTINCT tax_digits FROM supplier_ids WHERE person_type = 'PJ')
LEFT JOIN registry_addresses r USING (tax_digits)
LEFT JOIN payload_addresses p USING (tax_digits)
