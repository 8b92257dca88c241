WITH accepted AS (
    SELECT * FROM {{sanitized_points(FROM point_requests)}} JOIN (
        SELECT request_id, coalesce(season, 'Itumba') AS season, {{moment(expiration_date)}} AS expiry,
               {{moment(stock_entry_timestamp)}} AS entry
        FROM point_requests
    ) USING (request_id)
)
SELECT request_id, coalesce({{season_number(season)}}, 1) AS season_numeric, price_per_unit, available_stock,
       effectiveness_rating, promotion, {{density_number(population_density)}} AS density_numeric,
       {{income_number(income_level)}} AS income_numeric,
       {{serving_multiplier(atc_code; season)}}::DOUBLE AS seasonal_multiplier,
       0.1 * available_stock / (available_stock + 1) AS stock_turnover_ratio,
       CASE WHEN expiry IS NULL THEN 60 ELSE greatest(0, {{whole_days(target_date; expiry)}}) END AS days_until_expiry,
       CASE WHEN entry IS NULL THEN 30 ELSE greatest(0, {{whole_days(entry; target_date)}}) END
           AS days_since_stock_entry,
       price_per_unit / (effectiveness_rating + 0.1) AS price_effectiveness_ratio,
       promotion * density_numeric * income_numeric AS promo_demo_impact,
       {{serving_category(atc_code)}} AS drug_category
FROM accepted
