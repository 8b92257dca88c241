WITH requests AS MATERIALIZED {{typed_ranges(FROM range_requests)}}
SELECT request_id, 'season_mismatch' AS warning, {{season_of(start_date)}} AS expected_season
FROM requests WHERE season <> expected_season
UNION ALL SELECT request_id, 'critical_stock', NULL FROM requests WHERE coalesce(available_stock, 0) < 50
UNION ALL SELECT request_id, 'low_stock', NULL FROM requests WHERE available_stock >= 50 AND available_stock < 100
UNION ALL SELECT request_id, 'near_expiry', NULL FROM requests WHERE expiry - received < 30
UNION ALL SELECT request_id, 'high_price', NULL FROM requests
WHERE price_per_unit > 50 AND coalesce(income_level, 'medium') IN ('low', 'medium')
