SELECT src, dst, a.agency_id, kinds, a.n_contracts AS src_contracts, b.n_contracts AS dst_contracts,
       a.total_value AS src_value, b.total_value AS dst_value
FROM link_kinds
JOIN sales a ON a.supplier_id = src
JOIN sales b ON b.supplier_id = dst AND b.agency_id = a.agency_id
