SELECT pharmacy_name, drug_id, count(*) AS n, sum(units_sold) AS total, max(sale_date) AS last_sale_date,
       last(available_stock ORDER BY sale_date, row_id) AS stock, stock::HUGEINT * n / nullif(total, 0) AS days_left,
       30 * total - stock::HUGEINT * n AS shortfall
FROM $1
GROUP BY pharmacy_name, drug_id
