WITH seasons AS (
    SELECT request_id, {{serving_category(code)}} AS drug_category, name,
           (10 * {{serving_multiplier(code; name)}})::INTEGER AS tenths
    FROM (
        SELECT request_id, {{trimmed(atc_code)}} AS code, unnest(['Itumba', 'Icyi', 'Umuhindo', 'Urugaryi']) AS name
        FROM range_requests
    )
), swings AS (
    SELECT request_id, drug_category,
           first(name ORDER BY tenths DESC, {{season_number(name)}}) AS peak_season,
           max(tenths) / 10 AS peak_multiplier,
           first(name ORDER BY tenths, {{season_number(name)}}) AS low_season, min(tenths) / 10 AS low_multiplier,
           round(100 * (max(tenths) - min(tenths)) / min(tenths))::INTEGER AS variation_pct
    FROM seasons
    GROUP BY request_id, drug_category
)
SELECT *, {{season_period(peak_season)}} AS peak_period, {{season_period(low_season)}} AS low_period,
       CASE WHEN variation_pct >= 50 THEN 'Strongly seasonal: build stock well ahead of the peak'
            WHEN variation_pct > 0 THEN 'Mildly seasonal: adjust orders as the seasons turn'
            ELSE 'Steady all year' END AS category_note
FROM swings
