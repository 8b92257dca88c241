WITH correlations AS (
    SELECT name AS feature, count(x + units_sold) AS pair_count, {{pearson(x; units_sold)}} AS r
    FROM {{numeric_cells}} JOIN pharmacy_sales USING (row_id)
    WHERE name <> 'units_sold'
    GROUP BY name
)
SELECT feature, pair_count, r AS correlation,
       CASE WHEN r IS NOT NULL THEN row_number() OVER (ORDER BY r DESC NULLS LAST, feature) END::INTEGER AS signed_rank,
       CASE WHEN r IS NOT NULL
            THEN row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature) END::INTEGER AS absolute_rank
FROM correlations
