-- The distinct words of each contract's subject, for those that have any.
SELECT contract_id, list_distinct(regexp_extract_all(strip_accents(lower(subject)), '[a-z0-9]+')) AS words
FROM distinct_contracts
WHERE len(words) > 0
