SELECT *, total_value::DOUBLE / nullif(agency_total, 0)::DOUBLE AS share FROM sales
