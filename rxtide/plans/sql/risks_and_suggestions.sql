WITH requests AS MATERIALIZED (
    SELECT *, coalesce(available_stock, 0) AS stock FROM {{typed_ranges(FROM range_requests)}}
)
SELECT request_id, 'risk' AS kind, 'low_stock' AS code, if(stock < 50, 'High', 'Medium') AS severity
FROM requests WHERE stock < 100
UNION ALL SELECT request_id, 'risk', 'expiry', if(expiry - received < 7, 'High', 'Medium')
FROM requests WHERE expiry - received < 30
UNION ALL SELECT request_id, 'risk', 'price', 'Medium'
FROM requests WHERE price_per_unit > 50 AND coalesce(income_level, 'medium') IN ('low', 'medium')
UNION ALL SELECT request_id, 'suggestion', 'reduce_stock', 'Medium' FROM requests WHERE stock > 1000
UNION ALL SELECT request_id, 'suggestion', 'stock_up_early', 'High'
FROM requests WHERE atc_code IN ('N02BE', 'N02BB', 'R03')
UNION ALL SELECT request_id, 'suggestion', 'premium_pricing', 'Medium'
FROM requests WHERE effectiveness_rating >= 8 AND price_per_unit < 30
