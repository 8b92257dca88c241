SELECT * REPLACE (
    CASE WHEN isfinite(price_per_unit) THEN price_per_unit END AS price_per_unit,
    CASE WHEN isfinite(disease_outbreak) THEN disease_outbreak END AS disease_outbreak,
    CASE WHEN isfinite(availability_score) THEN availability_score END AS availability_score
)
FROM pharmacy_sales
