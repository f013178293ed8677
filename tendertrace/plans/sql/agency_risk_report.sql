WITH in_split AS (SELECT unnest([contract_id_1, contract_id_2]) AS contract_id FROM party_pairs WHERE is_split)
SELECT agency_id, count(*) AS n_contracts, count(DISTINCT supplier_id) AS n_suppliers,
       coalesce(sum(c.total_value), 0)::DECIMAL(28,2) AS total_value,
       (SELECT count(*) FROM linked_at_agency l WHERE l.agency_id = c.agency_id) AS n_linked_pairs,
       (SELECT count(*) FROM party_pairs p WHERE p.agency_id = c.agency_id) AS n_repeat_pairs,
       (SELECT count(*) FROM party_pairs p WHERE p.agency_id = c.agency_id AND is_split) AS n_split_pairs,
       coalesce(sum(c.total_value) FILTER (contract_id IN (SELECT contract_id FROM in_split)), 0)::DECIMAL(28,2)
           AS split_value
FROM loaded_contracts c
GROUP BY agency_id
