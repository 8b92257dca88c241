SELECT request_id, {{trimmed(pharmacy_name)}} AS pharmacy_name,
       CASE WHEN {{trimmed(province)}} IN ('Northern', 'Southern', 'Eastern', 'Western', 'Unknown')
            THEN {{trimmed(province)}} ELSE 'Kigali' END AS province,
       {{trimmed(drug_id)}} AS drug_id, coalesce({{trimmed(atc_code)}}, 'Unknown') AS atc_code,
       lower({{trimmed(population_density)}}) AS population_density, lower({{trimmed(income_level)}}) AS income_level,
       coalesce({{moment(target_date)}}, received_at)::DATE AS target_date,
       least(50000, greatest(0, coalesce({{number(available_stock)}}, 0))) AS available_stock,
       least(1000, greatest(0.01, coalesce({{number(price_per_unit)}}, 30))) AS price_per_unit,
       least(10, greatest(1, coalesce({{number(effectiveness_rating)}}, 5))) AS effectiveness_rating,
       least(50, greatest(0, coalesce({{number(competitor_count)}}, 3))) AS competitor_count,
       least(1, greatest(0, coalesce({{number(promotion)}}, 0))) AS promotion,
       least(1, greatest(0, coalesce({{number(disease_outbreak)}}, 0))) AS disease_outbreak,
       least(1, greatest(0, coalesce({{number(holiday_week)}}, 0))) AS holiday_week
FROM $1 AS sent
WHERE sent.pharmacy_name <> '' AND sent.drug_id <> ''
