WITH levels AS (
    SELECT outbreak_level, level_order, count(units_sold) AS row_count, avg(units_sold) AS mean_units
    FROM (VALUES ('None', 1), ('Low', 2), ('Medium', 3), ('High', 4)) AS named(outbreak_level, level_order)
    LEFT JOIN {{labelled_sales}} ON ceil(disease_outbreak * 2) = level_order
    GROUP BY ALL
)
SELECT *, {{percent_over(mean_units; SELECT mean_units FROM levels WHERE level_order = 1)}} AS pct_over_none,
       {{percent_over(mean_units; SELECT mean_units FROM levels WHERE level_order = 2)}} AS pct_over_low
FROM levels
