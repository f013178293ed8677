WITH RECURSIVE labels(supplier_id, cluster_id) USING KEY (supplier_id) AS (
    SELECT cnpj_contratada, cnpj_contratada FROM dim_fornecedores
    UNION ALL
    SELECT dst, min(changed.cluster_id)
    FROM labels changed
    JOIN supplier_arcs ON src = changed.supplier_id
    JOIN recurring.labels known ON known.supplier_id = dst
    WHERE changed.cluster_id < known.cluster_id
    GROUP BY dst
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labels
