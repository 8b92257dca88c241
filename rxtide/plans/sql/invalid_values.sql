SELECT column_name, invalid_value, count(*) AS row_count
FROM (
    SELECT 'season', season FROM pharmacy_sales WHERE season NOT IN ('Itumba', 'Icyi', 'Umuhindo', 'Urugaryi')
    UNION ALL SELECT 'province', province FROM pharmacy_sales
    WHERE province NOT IN ('Kigali', 'Northern', 'Southern', 'Eastern', 'Western')
    UNION ALL SELECT 'atc_code', atc_code FROM pharmacy_sales
    WHERE atc_code NOT IN ('M01AB', 'M01AE', 'N02BA', 'N02BE', 'N02BB', 'N05B', 'N05C', 'R03', 'R06', 'Unknown')
    UNION ALL SELECT 'population_density', population_density FROM pharmacy_sales
    WHERE population_density NOT IN ('low', 'medium', 'high')
    UNION ALL SELECT 'income_level', income_level FROM pharmacy_sales
    WHERE income_level NOT IN ('low', 'medium', 'higher', 'high')
) AS strays(column_name, invalid_value)
GROUP BY ALL
