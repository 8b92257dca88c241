WITH cleaned AS (
    SELECT * FROM {{clean_sales}} WHERE pharmacy_name IS NOT NULL
), overall AS (
    SELECT pharmacy_name,
           first(province ORDER BY sale_date NULLS LAST, row_id) FILTER (province IS NOT NULL) AS province,
           sum(units_sold)::BIGINT AS total_units, avg(units_sold) AS mean_units, count(DISTINCT drug_id) AS drug_count,
           avg(coalesce(units_sold / nullif(available_stock + 1, 0), 0)) AS mean_turnover
    FROM cleaned
    GROUP BY pharmacy_name
), by_season AS (
    SELECT pharmacy_name, list(season ORDER BY season) AS seasons, list(units ORDER BY season) AS season_units
    FROM (SELECT pharmacy_name, season, sum(units_sold)::BIGINT AS units FROM cleaned GROUP BY ALL)
    GROUP BY pharmacy_name
), by_drug AS (
    SELECT pharmacy_name, list(drug_id ORDER BY units DESC, drug_id) AS drugs, list(units ORDER BY units DESC) AS totals
    FROM (SELECT pharmacy_name, drug_id, sum(units_sold)::BIGINT AS units FROM cleaned GROUP BY ALL)
    WHERE drug_id IS NOT NULL
    GROUP BY pharmacy_name
)
SELECT overall.*, seasons, season_units, coalesce(drugs[:5], []) AS top_drugs,
       coalesce(totals[:5], []) AS top_drug_units
FROM overall JOIN by_season USING (pharmacy_name) LEFT JOIN by_drug USING (pharmacy_name)
