WITH seasons AS (
    SELECT season, count(*) AS season_rows, avg(units_sold) AS season_mean FROM {{labelled_sales}} GROUP BY season
)
SELECT season, row_number() OVER (PARTITION BY season ORDER BY avg(units_sold) DESC, drug_id)::INTEGER AS drug_rank,
       drug_id, avg(units_sold) AS drug_mean, season_rows, season_mean
FROM {{labelled_sales}} JOIN seasons USING (season)
WHERE drug_id IS NOT NULL
GROUP BY season, drug_id, season_rows, season_mean
QUALIFY drug_rank <= 3
