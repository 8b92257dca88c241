SELECT * REPLACE (
    coalesce(atc_code, 'Unknown') AS atc_code,
    coalesce(season, 'Itumba') AS season,
    coalesce(population_density, 'medium') AS population_density,
    coalesce(income_level, 'medium') AS income_level,
    coalesce(supply_chain_delay, 'None') AS supply_chain_delay,
    coalesce(available_stock, median(available_stock::DOUBLE) OVER (), 0) AS available_stock,
    coalesce(price_per_unit, median(price_per_unit) OVER (), 0) AS price_per_unit,
    coalesce(promotion, median(promotion::DOUBLE) OVER (), 0) AS promotion,
    coalesce(effectiveness_rating, median(effectiveness_rating::DOUBLE) OVER (), 0) AS effectiveness_rating
)
FROM {{labelled_sales}}
