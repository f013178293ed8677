-- The constant prediction that expected_value_model has to beat.
SELECT avg(ln(total_value)) AS mean FROM distinct_contracts WHERE total_value > 0 AND signed_on < DATE '2026-01-01'
