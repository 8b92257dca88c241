list_position((SELECT list(DISTINCT $1 ORDER BY $1) FROM pharmacy_sales
               WHERE sale_date < DATE '2025-01-01' AND $1 IS NOT NULL), $1) - 1
