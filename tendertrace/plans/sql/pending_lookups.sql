SELECT tax_digits, count(*) AS n_suppliers
FROM supplier_ids
WHERE person_type = 'PJ' AND tax_digits NOT IN (SELECT tax_digits FROM lookup_responses)
GROUP BY tax_digits
