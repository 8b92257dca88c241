WITH cells AS (
    SELECT unnest(['season', 'promotion']) AS factor, unnest([season, promotion::VARCHAR]) AS factor_level,
           units_sold::DOUBLE AS x
    FROM {{labelled_sales}}
), boxes AS (
    SELECT factor, factor_level, quantile_cont(x, 0.25) AS q1, median(x) AS median_units, quantile_cont(x, 0.75) AS q3
    FROM cells
    GROUP BY ALL
)
SELECT factor, factor_level, count(*) AS row_count, q1, median_units, q3,
       least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
       greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
       count(*) FILTER (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outlier_count
FROM cells JOIN boxes USING (factor, factor_level)
GROUP BY factor, factor_level, q1, median_units, q3
