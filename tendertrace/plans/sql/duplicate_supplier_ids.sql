SELECT supplier_id, tax_digits, count(*) OVER party AS n_spellings, n_contracts,
       (sum(n_contracts) OVER party)::BIGINT AS party_contracts
FROM (
    SELECT supplier_id, tax_digits, count(contract_id) AS n_contracts
    FROM supplier_ids
    LEFT JOIN distinct_contracts USING (supplier_id)
    WHERE length(tax_digits) IN (11, 14)
    GROUP BY ALL
)
WINDOW party AS (PARTITION BY tax_digits)
QUALIFY n_spellings > 1
