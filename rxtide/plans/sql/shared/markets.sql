SELECT request_id, province, coalesce(population_density, 'medium') AS density,
       coalesce(income_level, 'medium') AS income
FROM market_requests
