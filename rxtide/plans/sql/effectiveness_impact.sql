SELECT effectiveness_rating, count(*) AS row_count, avg(units_sold) AS mean_units,
       (SELECT {{pearson(effectiveness_rating; units_sold)}} FROM pharmacy_sales) AS overall_correlation
FROM {{labelled_sales}}
WHERE effectiveness_rating IS NOT NULL
GROUP BY effectiveness_rating
