WITH used AS {{labelled_sales}}, banded AS (
    SELECT units_sold, coalesce(supply_chain_delay, 'None') AS delay, {{band(availability_score; edges)}} AS band
    FROM (SELECT *, {{band_edges(SELECT availability_score FROM used; 4)}} AS edges FROM used)
), scoped AS (
    SELECT *, unnest(['availability', 'crossed']) AS scope, unnest(['ALL', delay]) AS delay_level FROM banded
), cells AS (
    SELECT *, unnest([1, 2, 3, 4]) AS band
    FROM (SELECT scope, delay_level FROM scoped UNION SELECT 'availability', 'ALL')
)
SELECT scope, delay_level, ['Low', 'Medium', 'High', 'Very High'][band] AS availability_band,
       count(units_sold) AS row_count, avg(units_sold) AS mean_units,
       {{percent_over(avg(units_sold); first(avg(units_sold)) OVER (PARTITION BY scope, delay_level ORDER BY band))}}
           AS pct_over_low
FROM cells LEFT JOIN scoped USING (scope, delay_level, band)
GROUP BY scope, delay_level, band
UNION ALL
SELECT 'delay', delay, 'ALL', count(*), avg(units_sold), NULL FROM banded GROUP BY delay
