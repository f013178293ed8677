WITH located AS (
    SELECT supplier_id, address, min(response_id) AS response_id
    FROM answered_suppliers
    JOIN lookup_responses USING (tax_digits)
    GROUP BY ALL
)
SELECT a.supplier_id AS src, b.supplier_id AS dst, address, greatest(a.response_id, b.response_id) AS raised_by
FROM located a
JOIN located b USING (address)
WHERE src < dst
