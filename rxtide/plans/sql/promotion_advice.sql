WITH requests AS (
    SELECT request_id, coalesce(population_density, 'medium') AS density, coalesce(income_level, 'medium') AS income,
           coalesce(season, 'Itumba') AS season, coalesce(promotion, 0) AS promotion
    FROM {{typed_ranges(FROM range_requests)}}
)
SELECT request_id, income || ' income, ' || density || ' density' AS target_market,
       {{density_number(density)}} AS market_size, {{income_number(income)}} AS affordability_score,
       if(density = 'high' AND income IN ('higher', 'high'), 'High', 'Medium') AS attractiveness,
       promotion * market_size AS promotion_score,
       CASE WHEN promotion = 0 AND density = 'high' AND season IN ('Umuhindo', 'Itumba') THEN 'launch'
            WHEN promotion <> 0 AND density = 'low' AND season = 'Icyi' THEN 'cut'
            WHEN promotion = 0 AND density = 'high' THEN 'seasonal' ELSE 'keep' END AS advice
FROM requests
