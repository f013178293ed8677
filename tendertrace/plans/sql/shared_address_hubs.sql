WITH business AS (
    SELECT *, count(DISTINCT supplier_id) OVER (PARTITION BY address, agency_id) AS n_sellers
    FROM enrich_addresses
    JOIN supplier_ids USING (supplier_id)
    LEFT JOIN distinct_contracts USING (supplier_id)
    WHERE address IS NOT NULL
)
SELECT address, count(DISTINCT supplier_id) AS n_suppliers, count(DISTINCT left(tax_digits, 8)) AS n_companies,
       count(contract_id) AS n_contracts, count(DISTINCT agency_id) AS n_agencies,
       coalesce(sum(total_value), 0)::DECIMAL(28,2) AS total_value,
       count(DISTINCT agency_id) FILTER (n_sellers > 1) AS n_common_agencies
FROM business
GROUP BY address
HAVING n_suppliers > 1
