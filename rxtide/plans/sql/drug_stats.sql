SELECT drug_id, count(*) AS row_count, sum(units_sold)::BIGINT AS total_units, avg(units_sold) AS mean_units,
       median(units_sold::DOUBLE) AS median_units, stddev_samp(units_sold) AS std_units
FROM {{labelled_sales}}
WHERE drug_id IS NOT NULL
GROUP BY drug_id
