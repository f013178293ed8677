SELECT src, dst, a.agency_id, greatest(a.feed_id, b.feed_id) AS raised_by
FROM address_network
JOIN first_dealings a ON a.supplier_id = src
JOIN first_dealings b ON b.supplier_id = dst AND b.agency_id = a.agency_id
WHERE raised_by IS NOT NULL
