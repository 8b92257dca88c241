WITH cells AS (
    SELECT units_sold,
           unnest(['pharmacy_name', 'province', 'drug_id', 'atc_code', 'season', 'population_density', 'income_level',
                   'supply_chain_delay', 'center_type']) AS factor,
           unnest([pharmacy_name, province, drug_id, atc_code, season, population_density, income_level,
                   supply_chain_delay, center_type]) AS level
    FROM {{labelled_sales}}
), means AS (
    SELECT *, avg(units_sold) OVER (PARTITION BY factor, level) AS own,
           avg(units_sold) OVER (PARTITION BY factor) AS grand
    FROM cells
    WHERE level IS NOT NULL
)
SELECT factor, count(DISTINCT level) AS level_count, count(*) AS row_count,
       sum((own - grand) ^ 2) / nullif(level_count - 1, 0)
           / nullif(sum((units_sold - own) ^ 2), 0) * (row_count - level_count) AS f_statistic
FROM means
GROUP BY factor
