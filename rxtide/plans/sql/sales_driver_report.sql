WITH lifts AS (
    SELECT * FROM {{promotion_lift}} WHERE scope = 'drug'
), seasons AS {{extremes('all'; season)}}
SELECT * FROM (
    SELECT 'correlation_' || signed_rank AS finding, feature AS subject, correlation AS finding_value
    FROM {{target_correlations}}
    WHERE signed_rank <= 3 AND correlation > 0
    UNION ALL SELECT 'mean_promotion_lift', NULL, avg(lift_percent) FROM lifts
    UNION ALL SELECT 'top_promotion_drug', drug_id, lift_percent FROM lifts WHERE lift_rank = 1
    UNION ALL SELECT 'peak_season', peak, peak_mean FROM seasons
    UNION ALL SELECT 'low_season', low, low_mean FROM seasons
    UNION ALL SELECT 'season_gap_pct', NULL, (variation - 1) * 100 FROM seasons
)
WHERE finding_value IS NOT NULL
