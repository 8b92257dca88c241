SELECT row_id, pharmacy_name, sale_date, season AS stated_season, {{season_of(sale_date)}} AS expected_season
FROM pharmacy_sales
WHERE sale_date IS NOT NULL AND season IS DISTINCT FROM expected_season
