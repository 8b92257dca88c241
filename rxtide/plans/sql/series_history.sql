WITH history AS (
    SELECT row_id, lag(units_sold, 1) OVER series AS one_back, lag(units_sold, 7) OVER series AS seven_back,
           avg(units_sold) OVER (series ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling,
           avg(units_sold) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS earlier
    FROM {{labelled_sales}}
    WHERE pharmacy_name IS NOT NULL AND drug_id IS NOT NULL
    WINDOW series AS (PARTITION BY pharmacy_name, drug_id ORDER BY sale_date NULLS LAST, row_id)
)
SELECT row_id, units_sold, coalesce(one_back, 0) AS prev_day_sales, coalesce(seven_back, 0) AS prev_week_sales,
       coalesce(rolling, 0) AS rolling_7day_mean, coalesce(earlier, 0) AS prior_7day_mean
FROM {{labelled_sales}} LEFT JOIN history USING (row_id)
