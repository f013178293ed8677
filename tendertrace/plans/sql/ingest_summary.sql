WITH located AS (
    SELECT 'registry' AS source, supplier_id, address FROM enrich_addresses
    UNION ALL SELECT 'lookup', supplier_id, address FROM answered_suppliers
), stored AS (
    SELECT * FROM located WHERE supplier_id IN (SELECT supplier_id FROM loaded_contracts)
)
SELECT source,
       (SELECT count(*) FROM loaded_contracts) AS n_contracts,
       (SELECT count(*) FROM stored WHERE source = s.source) AS n_suppliers,
       (SELECT count(address) FROM loaded_contracts JOIN stored USING (supplier_id) WHERE source = s.source)
           AS n_with_address,
       (SELECT count(*) FROM stored a JOIN stored b USING (source, address)
        WHERE a.source = s.source AND a.supplier_id < b.supplier_id) AS n_links
FROM (VALUES ('registry'), ('lookup')) s(source)
