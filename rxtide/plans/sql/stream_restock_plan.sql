WITH stocked AS (SELECT * FROM {{series_sales}} WHERE available_stock IS NOT NULL)
SELECT pharmacy_name, drug_id, n AS row_count, avg_daily_units, last_sale_date, current_stock, restock_needed, priority
FROM {{stock_positions(FROM stocked)}} JOIN {{restock_history}} USING (pharmacy_name, drug_id)
