SELECT * FROM {{labelled_sales}} WHERE pharmacy_name IS NOT NULL AND drug_id IS NOT NULL AND sale_date IS NOT NULL
