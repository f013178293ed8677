WITH RECURSIVE companions AS (
    SELECT src, dst FROM tender_meetings GROUP BY src, dst HAVING count(*) >= 2
), peeled(supplier_id, gone) USING KEY (supplier_id) AS (
    SELECT src, true FROM companions GROUP BY src HAVING count(*) < 3
    UNION ALL
    SELECT src, true
    FROM companions
    WHERE src NOT IN (SELECT supplier_id FROM recurring.peeled)
    GROUP BY src
    HAVING count(*) FILTER (dst NOT IN (SELECT supplier_id FROM recurring.peeled)) < 3
)
SELECT src AS supplier_id, count(*) AS n_companions,
       count(*) FILTER (dst NOT IN (SELECT supplier_id FROM peeled)) AS core_companions
FROM companions
WHERE src NOT IN (SELECT supplier_id FROM peeled)
GROUP BY src
