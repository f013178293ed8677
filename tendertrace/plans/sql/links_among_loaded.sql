-- The address links that a full registry load stores.
SELECT *
FROM same_address_links
WHERE src IN (SELECT supplier_id FROM loaded_contracts) AND dst IN (SELECT supplier_id FROM loaded_contracts)
