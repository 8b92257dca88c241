WITH validated AS MATERIALIZED {{validated_ranges(FROM range_requests)}}, seasons AS (
    SELECT request_id, season, confidence, count(*) AS n, sum(final_prediction) AS demand, min(forecast_date) AS met
    FROM {{range_days(FROM validated)}}
    GROUP BY ALL
), totals AS (
    SELECT request_id, confidence, sum(n)::INTEGER AS total_days, sum(demand)::BIGINT AS total_demand,
           first(season ORDER BY n DESC, met) AS primary_season
    FROM seasons
    GROUP BY request_id, confidence
), answers AS (
    SELECT request_id, error_code, totals.* EXCLUDE request_id,
           CASE WHEN error_code IS NULL THEN coalesce(available_stock, 0) END AS current_stock,
           (current_stock * 1000000)::HUGEINT * total_days AS supply, total_demand * 1000000 AS need
    FROM validated LEFT JOIN totals USING (request_id)
)
SELECT request_id, error_code, total_days, total_demand,
       {{nearest_even(100 * total_demand; total_days)}} / 100 AS average_daily_demand, current_stock,
       {{nearest_even(10 * supply; need)}} / 10 AS stock_days,
       CASE WHEN supply < 7 * need THEN 'URGENT' WHEN supply < 14 * need THEN 'HIGH'
            WHEN supply < 30 * need THEN 'MEDIUM'
            WHEN supply < 60 * need THEN 'LOW' WHEN error_code IS NULL THEN 'ADEQUATE' END AS restock_tier,
       primary_season, confidence
FROM answers
