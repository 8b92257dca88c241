WITH latest AS (
    SELECT pharmacy_name, drug_id, max(max(sale_date)) OVER () AS as_of,
           last(province ORDER BY sale_date, row_id) FILTER (province IS NOT NULL) AS province,
           last(units_sold ORDER BY sale_date, row_id) AS units, last(atc_code ORDER BY sale_date, row_id) AS code,
           last(available_stock ORDER BY sale_date, row_id) AS current_stock
    FROM {{clean_sales}}
    WHERE pharmacy_name IS NOT NULL AND drug_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY pharmacy_name, drug_id
), days AS (
    SELECT *, {{season_of(as_of + ahead::INTEGER)}} AS season FROM (SELECT *, unnest(range(1, 31)) AS ahead FROM latest)
), tenths AS (
    SELECT pharmacy_name, drug_id, province, current_stock, (current_stock * 2)::HUGEINT * 5 AS stock,
           sum(units::HUGEINT * (10 * {{training_multiplier(code; season)}})::INTEGER) AS demand
    FROM days
    GROUP BY ALL
)
SELECT pharmacy_name, drug_id, province, current_stock, {{nearest_even(demand; 10)}} AS predicted_demand,
       CASE WHEN demand > 0 THEN {{nearest_even(300 * stock; demand)}} / 10 ELSE 999 END AS days_of_stock,
       {{nearest_even(greatest(12 * demand - 10 * stock, 0); 100)}} AS recommended_restock,
       CASE WHEN demand <= 0 THEN 'LOW' WHEN 30 * stock < 7 * demand THEN 'CRITICAL'
            WHEN 30 * stock < 14 * demand THEN 'HIGH' WHEN 30 * stock < 21 * demand THEN 'MEDIUM'
            ELSE 'LOW' END AS urgency
FROM tenths
