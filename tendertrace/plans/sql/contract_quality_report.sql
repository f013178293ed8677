SELECT agency_id, count(*) AS n_contracts, sum(n_rows - 1)::BIGINT AS n_copies,
       count(*) FILTER (total_value IS NULL) AS no_value,
       count(*) FILTER (total_value <= 0) AS not_positive,
       count(*) FILTER (signed_on IS NULL) AS undated,
       count(*) FILTER (ends_on < starts_on) AS ends_before_start,
       count(*) FILTER (published_on < signed_on) AS published_before_signing,
       max(published_on - signed_on) AS max_lag_days
FROM distinct_contracts
JOIN (SELECT id_contrato AS contract_id, count(*) AS n_rows FROM fato_contratos GROUP BY ALL) USING (contract_id)
GROUP BY agency_id
