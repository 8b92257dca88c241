WITH stocked AS (SELECT * FROM {{series_sales}} WHERE available_stock IS NOT NULL)
SELECT pharmacy_name, drug_id, total / n AS avg_daily_units, stock AS current_stock, days_left AS days_of_stock,
       30 * total / n AS projected_30_day, greatest(shortfall, 0) / n AS restock_needed,
       CASE WHEN days_left < 7 THEN 'URGENT' WHEN days_left < 14 THEN 'HIGH' WHEN days_left < 30 THEN 'MEDIUM'
            ELSE 'LOW' END AS priority
FROM {{stock_positions(FROM stocked)}}
