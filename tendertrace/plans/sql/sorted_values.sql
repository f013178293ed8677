-- The values whose quantiles approx_value_quantiles estimates.
SELECT method_id, category, list(total_value ORDER BY total_value) AS amounts
FROM distinct_contracts
WHERE total_value IS NOT NULL
GROUP BY ALL
