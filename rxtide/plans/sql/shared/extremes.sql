SELECT subject, first(level ORDER BY mean DESC, level) AS peak, max(mean) AS peak_mean,
       first(level ORDER BY mean, level) AS low, min(mean) AS low_mean, max(mean) / nullif(min(mean), 0) AS variation
FROM (SELECT $1 AS subject, $2 AS level, avg(units_sold) AS mean FROM {{labelled_sales}} GROUP BY ALL)
WHERE subject IS NOT NULL AND level IS NOT NULL
GROUP BY subject
