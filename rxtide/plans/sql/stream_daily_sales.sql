SELECT drug_id, sale_date, count(*) AS row_count, sum(units_sold)::BIGINT AS total_units
FROM {{labelled_sales}}
WHERE drug_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY ALL
