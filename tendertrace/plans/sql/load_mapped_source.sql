SELECT supplier_id, e.supplier, address, if(address IS NULL, 0, count(*) OVER (PARTITION BY address) - 1) AS n_links,
       count(*) AS n_contracts, count(DISTINCT agency_id) AS n_agencies, count(DISTINCT method_id) AS n_methods,
       coalesce(sum(total_value), 0)::DECIMAL(28,2) AS total_value, max(signed_on) AS last_signed
FROM loaded_contracts
JOIN enrich_addresses e USING (supplier_id)
GROUP BY supplier_id, e.supplier, address
