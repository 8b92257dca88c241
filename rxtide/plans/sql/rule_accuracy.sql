SELECT pharmacy_name, count(*) AS row_count, avg(miss * miss) AS mse, sqrt(mse) AS rmse, avg(abs(miss)) AS mae,
       CASE WHEN count(DISTINCT units_sold) = 1 THEN 0 ELSE 1 - mse / var_pop(units_sold) END AS r2,
       100 * coalesce(sum(abs(miss / nullif(units_sold, 0))), 0) / count(*) AS mape,
       (least(1, greatest(0, r2)) + greatest(0, 1 - mape / 100)) / 2 AS confidence
FROM (SELECT *, units_sold::DOUBLE - {{demand_rule(disease_outbreak; holiday_week)}} AS miss FROM {{labelled_sales}})
WHERE pharmacy_name IS NOT NULL
GROUP BY pharmacy_name
