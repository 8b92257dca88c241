SELECT *, arg_min(available_stock, row_id) OVER (PARTITION BY pharmacy_name, drug_id, sale_date) AS series_last_stock,
       CASE WHEN sale_date = max(sale_date) OVER () THEN series_last_stock END AS table_last_stock
FROM {{series_sales}}
QUALIFY row_number() OVER (PARTITION BY pharmacy_name, drug_id ORDER BY sale_date DESC, row_id) = 1
