WITH used AS {{labelled_sales}}, seasons AS {{extremes('all'; season)}}, edged AS (
    SELECT *, ceil(disease_outbreak * 2) AS level, {{band_edges(SELECT price_per_unit FROM used; 5)}} AS prices,
           {{band_edges(SELECT availability_score FROM used; 4)}} AS scores
    FROM used
)
SELECT count(*) AS record_count, (SELECT peak FROM seasons) AS peak_season, (SELECT low FROM seasons) AS low_season,
       (SELECT (variation - 1) * 100 FROM seasons) AS season_gap_pct,
       {{lead_of_mean(level = 4; level = 1)}} AS outbreak_over_none_pct,
       {{lead_of_mean(level = 4; level = 2)}} AS outbreak_over_low_pct,
       {{lead_of_mean(price_per_unit <= prices[1]; price_per_unit > prices[4])}} AS price_sensitivity_pct,
       {{lead_of_mean(availability_score > scores[3]; availability_score <= scores[1])}} AS availability_lift_pct,
       {{pearson(effectiveness_rating; units_sold)}} AS rating_correlation
FROM edged
