WITH cells AS (
    SELECT row_id, sale_date, unnest(range(9)) AS place,
           unnest([pharmacy_name, province, drug_id, atc_code, season, population_density, income_level,
                   supply_chain_delay, center_type]) AS level
    FROM pharmacy_sales
), indicators AS (
    SELECT place, level, (row_number() OVER (ORDER BY place, level) - 1)::INTEGER AS slot
    FROM cells
    WHERE sale_date < DATE '2025-01-01' AND level IS NOT NULL
    GROUP BY place, level
)
SELECT row_id, (SELECT count(*) FROM indicators)::INTEGER AS vector_size,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS active_indices
FROM cells LEFT JOIN indicators USING (place, level)
GROUP BY row_id
