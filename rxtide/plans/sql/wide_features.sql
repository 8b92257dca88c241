SELECT row_id, year(sale_date)::INTEGER AS sale_year, month(sale_date)::INTEGER AS sale_month,
       day(sale_date)::INTEGER AS sale_day, (isodow(sale_date) - 1)::INTEGER AS day_of_week,
       (isodow(sale_date) > 5)::INTEGER AS is_weekend, quarter(sale_date)::INTEGER AS sale_quarter,
       {{whole_days(sale_date; expiration_date)}} AS days_until_expiry,
       {{whole_days(stock_entry_timestamp; sale_date)}} AS days_since_stock_entry,
       units_sold / nullif(available_stock, 0) AS inventory_turnover,
       avg(units_sold) OVER (PARTITION BY drug_id) AS avg_drug_sales,
       avg(units_sold) OVER (PARTITION BY pharmacy_name) AS avg_pharmacy_sales,
       CASE WHEN season IS NOT NULL THEN avg(units_sold) OVER (PARTITION BY season) END AS avg_season_sales,
       season || '_Promo' || promotion AS promotion_season,
       disease_outbreak * availability_score AS outbreak_x_availability
FROM {{series_sales}}
