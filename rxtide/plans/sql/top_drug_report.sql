SELECT drug_id, sales_rank, total_units, seasons.peak AS peak_season, seasons.low AS low_season,
       seasons.variation AS seasonal_variation, places.peak AS best_province, places.low AS worst_province,
       places.variation AS geo_variation
FROM {{drug_ranking}}
LEFT JOIN {{extremes(drug_id; season)}} AS seasons ON seasons.subject = drug_id
LEFT JOIN {{extremes(drug_id; province)}} AS places ON places.subject = drug_id AND sales_rank <= 8
WHERE sales_rank <= 10
