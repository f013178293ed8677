SELECT s.supplier_id, supplier, count(contract_id) AS n_contracts, count(DISTINCT agency_id) AS n_agencies,
       coalesce(sum(total_value), 0)::DECIMAL(28,2) AS total_value,
       (SELECT count(*) FROM address_network WHERE src = s.supplier_id)
           + (SELECT count(*) FROM address_network WHERE dst = s.supplier_id) AS n_links,
       (SELECT count(*) FROM party_pairs p WHERE p.supplier_id = s.supplier_id) AS n_repeat_pairs,
       (SELECT count(*) FROM party_pairs p WHERE p.supplier_id = s.supplier_id AND is_split) AS n_split_pairs
FROM supplier_ids s
LEFT JOIN loaded_contracts c ON c.supplier_id = s.supplier_id
GROUP BY s.supplier_id, supplier
