WITH RECURSIVE arcs AS (
    SELECT src, dst FROM address_network UNION ALL SELECT dst, src FROM address_network
), labels(supplier_id, cluster_id) USING KEY (supplier_id) AS (
    SELECT cnpj_contratada, cnpj_contratada FROM dim_fornecedores
    UNION ALL
    SELECT dst, min(changed.cluster_id)
    FROM labels changed
    JOIN arcs ON src = changed.supplier_id
    JOIN recurring.labels known ON known.supplier_id = dst
    WHERE changed.cluster_id < known.cluster_id
    GROUP BY dst
)
SELECT cluster_id, agency_id, count(*) AS n_suppliers, sum(s.n_contracts)::BIGINT AS n_contracts,
       sum(s.total_value)::DECIMAL(28,2) AS total_value, sum(s.total_value) / nullif(agency_total, 0) AS share
FROM sales s
JOIN labels USING (supplier_id)
GROUP BY cluster_id, agency_id, agency_total
HAVING n_suppliers > 1
