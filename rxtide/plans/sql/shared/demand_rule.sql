greatest(10, 100
    + CASE WHEN available_stock < 100 THEN 50 WHEN available_stock < 300 THEN 20 ELSE 0 END
    + CASE WHEN price_per_unit > 40 THEN -30 WHEN price_per_unit < 20 THEN 20 ELSE 0 END
    + CASE WHEN promotion <> 0 THEN 40 ELSE 0 END
    + CASE WHEN $1 <> 0 THEN 60 ELSE 0 END
    + CASE WHEN $2 <> 0 THEN 25 ELSE 0 END
    + CASE WHEN effectiveness_rating >= 8 THEN 30 WHEN effectiveness_rating <= 3 THEN -20 ELSE 0 END
    + CASE WHEN province = 'Kigali' THEN 20 ELSE 0 END
    + CASE population_density WHEN 'high' THEN 15 WHEN 'low' THEN -10 ELSE 0 END)::BIGINT
