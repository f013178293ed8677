WITH doors AS (
    SELECT *, try_cast(house_number AS BIGINT) AS door
    FROM supplier_ids
    JOIN registry_sites USING (tax_digits)
    WHERE street <> '' AND regexp_full_match(house_number, '[0-9]{1,9}')
)
SELECT a.supplier_id AS src, b.supplier_id AS dst, abs(a.door - b.door) AS number_gap
FROM doors a
JOIN doors b USING (street, district, town, state)
WHERE a.supplier_id < b.supplier_id AND number_gap IN (1, 2)
