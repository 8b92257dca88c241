WITH priced AS (
    SELECT * FROM {{labelled_sales}} WHERE price_per_unit IS NOT NULL
), banded AS (
    SELECT units_sold, {{band(price_per_unit; edges)}} AS band_order, unnest(['all', 'province']) AS scope,
           unnest(['ALL', province]) AS place
    FROM (SELECT *, {{band_edges(SELECT price_per_unit FROM priced; 5)}} AS edges FROM priced)
), cells AS (
    SELECT scope, place, unnest([1, 2, 3, 4, 5]) AS band_order
    FROM (SELECT scope, place FROM banded WHERE place IS NOT NULL UNION SELECT 'all', 'ALL')
), means AS (
    SELECT scope, place AS province, band_order, count(units_sold) AS row_count, avg(units_sold) AS mean_units
    FROM cells LEFT JOIN banded USING (scope, place, band_order)
    GROUP BY ALL
)
SELECT scope, province, ['Very Low', 'Low', 'Medium', 'High', 'Very High'][band_order] AS price_band, band_order,
       row_count, mean_units,
       {{percent_over(first(mean_units) OVER bands; last(mean_units) OVER bands)}} AS sensitivity_pct
FROM means
WINDOW bands AS (
    PARTITION BY scope, province ORDER BY band_order ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
