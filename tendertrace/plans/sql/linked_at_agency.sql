-- Each address-linked pair with each agency that both sell to.
SELECT src, dst, a.agency_id
FROM address_network
JOIN sales a ON a.supplier_id = src
JOIN sales b ON b.supplier_id = dst AND b.agency_id = a.agency_id
