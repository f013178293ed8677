WITH settings AS (
    SELECT threshold, unnest([0, 7, 30, 90]::BIGINT[]) AS window_days
    FROM (SELECT unnest([5000, 10000, 20000, 50000]::BIGINT[]) AS threshold)
), both_ways AS (
    SELECT agency_id, a.contract_id, abs(a.signed_on - b.signed_on) AS gap,
           greatest(coalesce(a.total_value, 0), coalesce(b.total_value, 0)) AS higher,
           a.total_value::DECIMAL(19,2) + b.total_value AS combined
    FROM loaded_contracts a
    JOIN loaded_contracts b USING (agency_id, supplier_id)
    WHERE a.contract_id <> b.contract_id
)
SELECT threshold, window_days, count(gap) // 2 AS n_pairs, count(*) FILTER (combined > threshold) // 2 AS n_strict,
       count(DISTINCT contract_id) AS n_contracts, count(DISTINCT agency_id) AS n_agencies
FROM settings
LEFT JOIN both_ways ON gap <= window_days AND higher < threshold
GROUP BY threshold, window_days
