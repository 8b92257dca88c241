WITH state AS (
    SELECT *, coalesce(available_stock, 0) AS stock, expiration_date::DATE - max(sale_date) OVER () AS days_left
    FROM {{latest_values}}
)
SELECT pharmacy_name, drug_id, 'low_stock' AS risk, CASE WHEN stock < 50 THEN 'High' ELSE 'Medium' END AS severity,
       stock::DOUBLE AS risk_value
FROM state WHERE stock < 100
UNION ALL
SELECT pharmacy_name, drug_id, 'expiry', CASE WHEN days_left < 7 THEN 'High' ELSE 'Medium' END, days_left
FROM state WHERE days_left < 30
UNION ALL
SELECT pharmacy_name, drug_id, 'price', 'Medium', price_per_unit
FROM state WHERE price_per_unit > 50 AND coalesce(income_level, 'medium') IN ('low', 'medium')
