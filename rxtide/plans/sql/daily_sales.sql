SELECT scope, subject, sale_date, sum(units_sold)::BIGINT AS total_units
FROM (
    SELECT 'pharmacy' AS scope, pharmacy_name AS subject, sale_date, units_sold FROM {{labelled_sales}}
    UNION ALL
    SELECT 'top_drug', drug_id, sale_date, units_sold
    FROM {{labelled_sales}} JOIN {{drug_ranking}} USING (drug_id)
    WHERE sales_rank <= 5
)
WHERE subject IS NOT NULL AND sale_date IS NOT NULL
GROUP BY ALL
