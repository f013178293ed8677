-- What approx_supplier_reach estimates.
SELECT supplier_id, period, count(DISTINCT agency_id) AS n_agencies
FROM (SELECT *, unnest([coalesce(year(signed_on)::VARCHAR, 'undated'), 'all']) AS period FROM distinct_contracts)
WHERE supplier_id IS NOT NULL AND agency_id IS NOT NULL
GROUP BY ALL
