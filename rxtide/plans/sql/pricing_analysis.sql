WITH requests AS (
    SELECT request_id, coalesce(price_per_unit, 30) AS price, {{income_number(income_level)}} AS income,
           CASE WHEN price > 0 THEN coalesce(effectiveness_rating, 5) / (price / 10) ELSE 0 END AS worth
    FROM {{typed_ranges(FROM range_requests)}}
)
SELECT request_id, printf('%.2f', worth)::DOUBLE AS value_score,
       CASE WHEN price > 40 THEN 'High' WHEN price > 20 THEN 'Medium' ELSE 'Low' END AS price_position,
       CASE WHEN price > 50 AND income <= 2 THEN 'Low' WHEN price > 30 AND income = 1 THEN 'Very Low'
            WHEN price < 20 AND income >= 3 THEN 'High' ELSE 'Moderate' END AS affordability,
       CASE WHEN worth > 2 AND income >= 3 THEN 'premium' WHEN income <= 2 AND worth < 1 THEN 'reduce'
            WHEN income <= 2 AND price > 40 THEN 'tier' ELSE 'keep' END AS advice
FROM requests
