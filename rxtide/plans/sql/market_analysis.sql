SELECT request_id,
       ['Low', 'Low', 'Low', 'Medium', 'High', 'Very High', 'Very High']
           [{{density_number(density)}} + {{income_number(income)}}] AS attractiveness,
       CASE WHEN density = 'high' AND income = 'high' THEN 'premium_urban'
            WHEN density = 'high' AND income = 'medium' THEN 'urban_middle'
            WHEN density = 'medium' AND income = 'medium' THEN 'suburban'
            WHEN density = 'low' AND income = 'low' THEN 'rural' ELSE 'mixed' END AS segment,
       CASE WHEN density = 'high' AND income IN ('higher', 'high') THEN 'premium'
            WHEN income = 'medium' THEN 'competitive' ELSE 'value' END AS pricing,
       if(density = 'high', ['digital', 'social', 'providers'], [])
           || if(income IN ('low', 'medium'), ['loyalty', 'bulk', 'generics'], [])
           || if(income IN ('higher', 'high'), ['consultations', 'vip', 'brands'], []) AS tactics,
       if(province = 'Kigali', 'high', 'medium_low') AS saturation,
       if(attractiveness IN ('High', 'Very High'), 'differentiate', 'cost') AS growth
FROM {{markets}}
