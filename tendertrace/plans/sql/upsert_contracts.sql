SELECT contract_id, origin, agency_id, supplier_id, method_id,
       coalesce(total_value, 0)::DECIMAL(18,2) AS total_value, signed_on
FROM (
    SELECT *, 'stored' AS origin FROM loaded_contracts
    UNION ALL BY NAME
    SELECT *, 'feed' AS origin
    FROM typed_feed
    WHERE contract_id IS NOT NULL AND agency_id IS NOT NULL AND supplier_id IS NOT NULL AND method_id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY feed_id NULLS FIRST) = 1
