WITH lists AS (
    SELECT request_id, if(province = 'Kigali' AND density = 'high', ['corporate', 'insurance', 'specialty'], [])
        || if(income IN ('higher', 'high'), ['wellness', 'cosmetics', 'devices'], [])
        || if(income IN ('low', 'medium'), ['generics', 'education', 'payment_plans'], [])
        || ['malaria', 'respiratory', 'mental_health', 'community'] AS items
    FROM {{markets}}
)
SELECT *, CASE WHEN item_no <= 3 THEN 'immediate' WHEN item_no <= 6 THEN 'medium_term' ELSE 'long_term' END AS horizon
FROM (SELECT request_id, generate_subscripts(items, 1)::INTEGER AS item_no, unnest(items) AS opportunity FROM lists)
