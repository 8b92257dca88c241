SELECT row_id, units_sold, coalesce({{season_number(season)}}, 1) AS season_numeric,
       price_per_unit, available_stock, effectiveness_rating, promotion,
       {{density_number(population_density)}} AS density_numeric, {{income_number(income_level)}} AS income_numeric,
       {{training_multiplier(atc_code; season)}}::DOUBLE AS seasonal_multiplier,
       coalesce(units_sold / nullif(available_stock + 1, 0), 0) AS stock_turnover_ratio,
       greatest({{whole_days(sale_date; expiration_date)}}, 0) AS days_until_expiry,
       greatest({{whole_days(stock_entry_timestamp; sale_date)}}, 0) AS days_since_stock_entry,
       price_per_unit / (effectiveness_rating + 0.1) AS price_effectiveness_ratio,
       promotion * density_numeric * income_numeric AS promo_demo_impact,
       prev_day_sales, prev_week_sales, rolling_7day_mean,
       CASE WHEN province IS NULL OR drug_id IS NULL THEN 0
            ELSE avg(units_sold) OVER (PARTITION BY province, drug_id) END AS province_drug_avg,
       {{training_category(atc_code)}} AS drug_category, pharmacy_name, province
FROM {{clean_sales}} JOIN {{series_history}} USING (row_id, units_sold)
