WITH sold AS (
    SELECT agency_id, year(signed_on)::INTEGER AS signed_year, supplier_id, sum(total_value) AS amount
    FROM loaded_contracts
    WHERE signed_on IS NOT NULL AND total_value > 0
    GROUP BY ALL
), shares AS (
    SELECT *, amount / sum(amount) OVER (PARTITION BY agency_id, signed_year) AS share FROM sold
), years AS (
    SELECT agency_id, signed_year, sum(amount)::DECIMAL(28,2) AS total_value, count(*) AS n_suppliers,
           sum(share * share) AS hhi, first(supplier_id ORDER BY amount DESC, supplier_id) AS top_supplier_id,
           max(share) AS top_share
    FROM shares
    GROUP BY ALL
)
SELECT this.*, earlier.hhi AS previous_hhi
FROM years this
LEFT JOIN years earlier ON earlier.agency_id = this.agency_id AND earlier.signed_year = this.signed_year - 1
