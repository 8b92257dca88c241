WITH recent AS (
    SELECT * FROM {{series_sales}} WHERE available_stock IS NOT NULL QUALIFY max(sale_date) OVER () - sale_date <= 30
)
SELECT pharmacy_name, drug_id, total / n AS avg_daily_sales, total::BIGINT AS total_sales, stock AS current_stock,
       days_left AS days_supply_remaining, 30 * total / n AS forecast_30_day,
       {{nearest_even(greatest(shortfall, 0); n)}} AS restock_needed,
       CASE WHEN days_left <= 7 THEN 'URGENT' WHEN days_left <= 14 THEN 'HIGH' WHEN days_left <= 30 THEN 'MEDIUM'
            ELSE 'LOW' END AS priority
FROM {{stock_positions(FROM recent)}}
