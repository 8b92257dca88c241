SELECT arg_max(COLUMNS(* EXCLUDE (row_id, step)), step)
FROM (SELECT *, row_number() OVER (ORDER BY sale_date, row_id) AS step FROM {{sales}}) AS sales
WHERE sales.pharmacy_name IS NOT NULL AND sales.drug_id IS NOT NULL AND sales.sale_date IS NOT NULL
GROUP BY sales.pharmacy_name, sales.drug_id
