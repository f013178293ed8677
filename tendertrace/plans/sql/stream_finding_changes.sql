WITH events AS (
    SELECT *, row_number() OVER (ORDER BY happened, deletes, event_id) AS step
    FROM (
        SELECT received_at AS happened, false AS deletes, feed_id AS event_id, * FROM typed_feed
        UNION ALL BY NAME
        SELECT requested_at AS happened, true AS deletes, delete_id AS event_id, node_label, node_key,
               if(node_label = 'contract', node_key, NULL) AS contract_id
        FROM delete_requests
    )
), acting AS (
    SELECT * FROM events e
    WHERE contract_id IS NOT NULL AND (deletes OR (
        agency_id IN (SELECT orgao_entidade_id FROM dim_orgaos)
        AND supplier_id IN (SELECT cnpj_contratada FROM dim_fornecedores)
        AND method_id IN (SELECT id_modalidade FROM dim_modalidades)
        AND NOT EXISTS (
            SELECT 1 FROM events d
            WHERE d.step < e.step AND d.node_key = CASE d.node_label
                WHEN 'agency' THEN e.agency_id WHEN 'supplier' THEN e.supplier_id WHEN 'method' THEN e.method_id::VARCHAR END
        )
    ))
    UNION ALL BY NAME
    SELECT *, 0 AS step, false AS deletes FROM loaded_contracts
), versions AS (
    SELECT * FROM acting QUALIFY NOT deletes AND lag(deletes, 1, true) OVER (PARTITION BY contract_id ORDER BY step)
), lives AS (
    SELECT contract_id, agency_id, supplier_id, signed_on, step AS born, least(
        (SELECT min(step) FROM events d WHERE d.node_label = 'contract' AND d.node_key = v.contract_id AND d.step > v.step),
        (SELECT min(step) FROM events d WHERE d.node_label = 'agency' AND d.node_key = v.agency_id),
        (SELECT min(step) FROM events d WHERE d.node_label = 'supplier' AND d.node_key = v.supplier_id)) AS died
    FROM versions v
    WHERE coalesce(total_value, 0) < 10000
), changes AS (
    SELECT unnest(['raised', 'withdrawn']) AS change, unnest([greatest(a.born, b.born), least(a.died, b.died)]) AS step,
           a.contract_id AS contract_id_1, b.contract_id AS contract_id_2, agency_id, supplier_id
    FROM lives a
    JOIN lives b USING (agency_id, supplier_id)
    WHERE a.contract_id < b.contract_id AND abs(a.signed_on - b.signed_on) <= 30
      AND coalesce(greatest(a.born, b.born) < least(a.died, b.died), true)
)
SELECT change, event_id, contract_id_1, contract_id_2, changes.agency_id, changes.supplier_id
FROM changes
JOIN events USING (step)
