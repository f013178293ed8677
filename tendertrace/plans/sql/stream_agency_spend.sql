SELECT agency_id, date_trunc('month', signed_on)::DATE AS month_start, count(*) AS n_contracts,
       coalesce(sum(f.total_value), 0)::DECIMAL(28,2) AS total_value,
       count(*) FILTER (coalesce(f.total_value, 0) < 10000) AS n_under,
       max(received_at::DATE - signed_on) AS max_lag_days
FROM (SELECT * FROM typed_feed QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY feed_id) = 1) f
WHERE contract_id IS NOT NULL AND agency_id IS NOT NULL AND signed_on IS NOT NULL
GROUP BY ALL
