-- The 200 most valuable loaded contracts of the widest-selling suppliers.
SELECT *
FROM loaded_contracts
WHERE supplier_id IN (SELECT supplier_id FROM top_multi_agency_suppliers)
ORDER BY total_value DESC NULLS FIRST, contract_id
LIMIT 200
