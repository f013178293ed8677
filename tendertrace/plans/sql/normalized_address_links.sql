WITH keyed AS (
    SELECT *, array_to_string(regexp_extract_all(strip_accents(lower(address)), '[a-z0-9]+'), ' ') AS address_key
    FROM enrich_addresses
)
SELECT a.supplier_id AS src, b.supplier_id AS dst, address_key, a.address AS src_address, b.address AS dst_address
FROM keyed a
JOIN keyed b USING (address_key)
WHERE address_key <> '' AND a.supplier_id < b.supplier_id AND a.address <> b.address
