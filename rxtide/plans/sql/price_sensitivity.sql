SELECT *, row_number() OVER (ORDER BY price_correlation NULLS LAST, atc_code)::INTEGER AS sensitivity_rank
FROM (
    SELECT atc_code, {{pearson(price_per_unit; units_sold)}} AS price_correlation, avg(price_per_unit) AS avg_price,
           avg(units_sold) AS avg_units
    FROM {{labelled_sales}}
    WHERE atc_code IS NOT NULL
    GROUP BY atc_code
)
