WITH parsed AS MATERIALIZED (
    SELECT request_id, unnest(['full', 'simple']) AS variant, unnest([false, true]) AS is_simple,
           {{number(available_stock)}} AS stock, {{number(price_per_unit)}} AS price, {{number(promotion)}} AS promo,
           {{number(disease_outbreak)}} AS outbreak, {{number(effectiveness_rating)}} AS rating,
           {{number(competitor_count)}} AS rivals, {{number(time_on_market)}} AS age,
           {{number(holiday_week)}} AS holiday,
           {{moment(target_date)}} AS target, {{moment(expiration_date)}} AS expiry,
           {{moment(stock_entry_timestamp)}} AS entry
    FROM point_requests
    WHERE pharmacy_name IS NOT NULL AND province IS NOT NULL AND drug_id IS NOT NULL AND target_date IS NOT NULL
), dated AS (
    SELECT *, coalesce(target, if(is_simple, TIMESTAMP '2024-01-01', NULL)) AS d FROM parsed
), features AS (
    SELECT request_id, variant, stock AS available_stock, coalesce(price, if(is_simple, 30, 0)) AS price_per_unit,
           promo AS promotion, outbreak AS disease_outbreak,
           coalesce(rating, if(is_simple, 5, 0)) AS effectiveness_rating,
           coalesce(rivals, if(is_simple, 3, 0)) AS competitor_count,
           coalesce(age, if(is_simple, 24, 0)) AS time_on_market,
           holiday AS holiday_week, year(d) AS target_year, month(d) AS target_month, day(d) AS target_day,
           isodow(d) - 1 AS day_of_week, isodow(d) > 5 AS is_weekend, quarter(d) AS target_quarter,
           dayofyear(d) AS day_of_year,
           if(is_simple, 60, greatest(0, {{whole_days(target; expiry)}})) AS days_until_expiry,
           if(is_simple, 30, greatest(0, {{whole_days(entry; target)}})) AS days_since_stock_entry,
           0 AS inventory_turnover, stock * 0.1 AS avg_drug_sales, stock * 0.05 AS prev_day_sales,
           stock * 0.15 AS avg_pharmacy_sales, outbreak * effectiveness_rating AS outbreak_effectiveness,
           1 AS price_position, stock * 0.3 AS prev_week_sales, stock * 0.08 AS rolling_7day_mean,
           coalesce(price, 30) AS avg_drug_price, promo * holiday AS promotion_holiday
    FROM dated
)
SELECT request_id, variant, coalesce(COLUMNS(* EXCLUDE (request_id, variant))::DOUBLE, 0) FROM features
