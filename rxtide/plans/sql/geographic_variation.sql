SELECT subject AS drug_id, peak AS best_province, peak_mean AS best_mean, low AS worst_province, low_mean AS worst_mean,
       variation AS geo_variation
FROM {{extremes(drug_id; province)}}
