WITH counts AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM {{sales}}) ON COLUMNS(*) INTO NAME column_name VALUE filled
)
SELECT column_name,
       CASE WHEN column_type = 'VARCHAR' THEN 'text' WHEN column_type IN ('DATE', 'TIMESTAMP') THEN 'time'
            ELSE 'numeric' END AS kind,
       row_count, row_count - filled AS null_count, null_count / row_count AS null_share,
       2 * null_count > row_count AS is_sparse,
       column_name IN ('pharmacy_name', 'province', 'drug_id', 'atc_code', 'sale_date', 'units_sold', 'available_stock',
                       'season', 'price_per_unit', 'promotion', 'effectiveness_rating', 'population_density',
                       'income_level') AS is_required
FROM (SELECT *, (SELECT count(*) FROM pharmacy_sales) AS row_count FROM counts)
JOIN (DESCRIBE pharmacy_sales) USING (column_name)
