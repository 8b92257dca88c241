WITH pharmacy_sales AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY file_id, line_no) AS row_id, * FROM {{ingest_sales_files}} WHERE status = 'ok'
), last_lines AS (
    SELECT pharmacy_name, drug_id, file_id AS stock_file_id, line_no AS stock_line_no
    FROM pharmacy_sales
    WHERE sale_date IS NOT NULL AND units_sold IS NOT NULL AND available_stock IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pharmacy_name, drug_id ORDER BY sale_date DESC, row_id DESC) = 1
)
SELECT pharmacy_name, drug_id, work_rank, plan.priority, plan.restock_needed, avg_daily_sales, plan.current_stock,
       plan.days_supply_remaining, stock_file_id, stock_line_no
FROM {{restock_recent}} AS plan
JOIN {{restock_worklist}} USING (pharmacy_name, drug_id)
JOIN last_lines USING (pharmacy_name, drug_id)
