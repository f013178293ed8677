SELECT prefix, count(*) FILTER (label = 'agency') AS n_agencies, count(*) FILTER (label = 'supplier') AS n_suppliers,
       count(*) FILTER (label = 'contract') AS n_contracts, count(*) FILTER (label <> 'method') AS n_total
FROM (SELECT unnest(['', '0', '1', '2', '3', '4', '5', '6', '7', '8', '9', 'EX-']) AS prefix)
LEFT JOIN graph_nodes ON starts_with(node_key, prefix)
GROUP BY prefix
