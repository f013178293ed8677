SELECT row_number() OVER (ORDER BY n_agencies DESC, total_value DESC NULLS FIRST, supplier_id) AS position, *
FROM (
    SELECT supplier_id, count(DISTINCT agency_id) AS n_agencies, sum(total_value)::DECIMAL(28,2) AS total_value
    FROM distinct_contracts
    WHERE supplier_id IS NOT NULL
    GROUP BY supplier_id
    HAVING n_agencies > 1
)
QUALIFY position <= 80
