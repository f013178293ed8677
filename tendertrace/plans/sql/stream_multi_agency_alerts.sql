SELECT supplier_id, lag(agency_id) OVER gained AS first_agency_id, agency_id AS second_agency_id, contract_id,
       feed_id AS raised_by
FROM first_dealings
WINDOW gained AS (PARTITION BY supplier_id ORDER BY feed_id NULLS FIRST)
QUALIFY row_number() OVER gained = 2 AND feed_id IS NOT NULL
