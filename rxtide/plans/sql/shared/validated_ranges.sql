SELECT *, CASE
    WHEN NOT coalesce(sent.pharmacy_name <> '' AND sent.province <> '' AND sent.drug_id <> '' AND sent.atc_code <> ''
        AND sent.start_date <> '' AND sent.end_date <> '' AND sent.season <> '', false) THEN 'missing_field'
    WHEN length(pharmacy_name) < 2 THEN 'short_name'
    WHEN province NOT IN ('Kigali', 'Northern', 'Southern', 'Eastern', 'Western') THEN 'bad_province'
    WHEN length(drug_id) < 2 THEN 'short_drug'
    WHEN atc_code <> 'Unknown' AND {{serving_category(atc_code)}} = 'General' THEN 'bad_atc'
    WHEN {{season_number(season)}} IS NULL THEN 'bad_season'
    WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_date'
    WHEN start_date > end_date THEN 'date_order'
    WHEN end_date - start_date > 1095 THEN 'long_span'
    WHEN received - start_date > 1825 THEN 'too_old'
    WHEN end_date - received > 1825 THEN 'too_far'
    WHEN sent.available_stock IS NOT NULL AND (available_stock BETWEEN 0 AND 100000) IS NOT TRUE THEN 'bad_stock'
    WHEN sent.price_per_unit IS NOT NULL AND (price_per_unit BETWEEN 0.01 AND 10000) IS NOT TRUE THEN 'bad_price'
    WHEN sent.effectiveness_rating IS NOT NULL AND (effectiveness_rating BETWEEN 1 AND 10) IS NOT TRUE THEN 'bad_rating'
    WHEN sent.promotion IS NOT NULL AND (promotion BETWEEN 0 AND 1) IS NOT TRUE THEN 'bad_promotion'
    WHEN population_density NOT IN ('low', 'medium', 'high') THEN 'bad_density'
    WHEN income_level NOT IN ('low', 'medium', 'higher', 'high') THEN 'bad_income'
    WHEN sent.expiration_date <> '' AND expiry IS NULL THEN 'bad_optional_date'
    WHEN sent.stock_entry_timestamp <> '' AND entry IS NULL THEN 'bad_optional_date'
    WHEN expiry < start_date THEN 'expired'
END AS error_code
FROM {{typed_ranges($1)}}
