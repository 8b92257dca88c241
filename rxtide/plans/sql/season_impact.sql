SELECT season, count(*) AS row_count, sum(units_sold)::BIGINT AS total_units, avg(units_sold) AS mean_units,
       median(units_sold::DOUBLE) AS median_units, stddev_samp(units_sold) AS std_units,
       row_number() OVER (ORDER BY avg(units_sold) DESC, season)::INTEGER AS season_rank,
       {{percent_over(avg(units_sold); min(avg(units_sold)) OVER ())}} AS pct_over_low
FROM {{labelled_sales}}
WHERE season IS NOT NULL
GROUP BY season
