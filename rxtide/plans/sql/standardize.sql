WITH scaled AS (
    SELECT row_id, name, CASE WHEN min(fitted) OVER same = max(fitted) OVER same THEN x - x
                              ELSE (x - avg(fitted) OVER same) / stddev_pop(fitted) OVER same END AS z
    FROM (
        SELECT row_id, name, x, CASE WHEN sale_date < DATE '2025-01-01' THEN x END AS fitted
        FROM {{numeric_cells}} JOIN pharmacy_sales USING (row_id)
    )
    WINDOW same AS (PARTITION BY name)
)
SELECT * FROM scaled PIVOT (max(z) FOR name IN (
    'available_stock', 'price_per_unit', 'promotion', 'effectiveness_rating', 'disease_outbreak', 'competitor_count',
    'time_on_market', 'holiday_week', 'availability_score'
))
