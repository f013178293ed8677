WITH named AS (
    SELECT *, array_to_string(regexp_extract_all(strip_accents(lower(supplier)), '[a-z0-9]+'), ' ') AS name
    FROM supplier_ids
    WHERE length(name) >= 10
)
SELECT a.supplier_id AS src, b.supplier_id AS dst, levenshtein(a.name, b.name) AS edits
FROM named a
JOIN named b ON a.supplier_id < b.supplier_id AND abs(length(a.name) - length(b.name)) <= 1
WHERE a.tax_digits <> b.tax_digits AND (a.root = b.root) IS NOT TRUE
  -- One edit leaves the start or the end of a name as it is.
  AND CASE WHEN left(a.name, 4) = left(b.name, 4) OR right(a.name, 4) = right(b.name, 4) THEN edits <= 1 END
