WITH entities AS (
    SELECT 'agency' AS label, agency_id AS node_key, agency AS name, count(contract_id) AS n_contracts
    FROM agency_names LEFT JOIN distinct_contracts USING (agency_id) GROUP BY ALL
    UNION ALL
    SELECT 'supplier', supplier_id, supplier, count(contract_id)
    FROM supplier_ids LEFT JOIN distinct_contracts USING (supplier_id) GROUP BY ALL
), named AS MATERIALIZED (
    SELECT *, regexp_extract_all(strip_accents(lower(name)), '[a-z0-9]+') AS name_words FROM entities
), terms AS MATERIALIZED (
    SELECT request_id, regexp_extract_all(strip_accents(lower(term)), '[a-z0-9]+') AS term_words
    FROM audit_requests
    WHERE kind = 'search'
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY n_contracts DESC, label, node_key) AS position,
       label, node_key, name, n_contracts
FROM terms
JOIN named ON len(term_words) > 0 AND list_has_all(name_words, term_words)
QUALIFY position <= 10
