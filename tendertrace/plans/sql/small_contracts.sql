-- The loaded contracts that are dated and under the threshold.
SELECT * FROM loaded_contracts WHERE signed_on IS NOT NULL AND coalesce(total_value, 0) < 10000
