WITH days AS (
    SELECT request_id, atc_code, {{demand_rule(0; 0)}} AS base_prediction,
           (0.5 + CASE WHEN available_stock > 0 THEN 0.2 ELSE 0 END + 0.025 * list_count(
               [sent.price_per_unit, sent.effectiveness_rating, population_density, income_level]))::DOUBLE
                   AS confidence,
           unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS forecast_date
    FROM $1
    WHERE error_code IS NULL
)
SELECT request_id, forecast_date, {{season_of(forecast_date)}} AS season, base_prediction,
       {{serving_multiplier(atc_code; season)}}::DOUBLE AS seasonal_multiplier,
       floor(base_prediction * seasonal_multiplier)::BIGINT AS final_prediction, confidence
FROM days
