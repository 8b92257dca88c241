SELECT drug_id, sum(units_sold)::BIGINT AS total_units,
       row_number() OVER (ORDER BY sum(units_sold) DESC, drug_id)::INTEGER AS sales_rank
FROM {{labelled_sales}}
WHERE drug_id IS NOT NULL
GROUP BY drug_id
