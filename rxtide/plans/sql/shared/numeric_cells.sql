SELECT row_id,
       unnest(['units_sold', 'available_stock', 'price_per_unit', 'promotion', 'effectiveness_rating',
               'disease_outbreak', 'competitor_count', 'time_on_market', 'holiday_week', 'availability_score']) AS name,
       unnest([units_sold, available_stock, price_per_unit, promotion, effectiveness_rating,
               disease_outbreak, competitor_count, time_on_market, holiday_week, availability_score]) AS x
FROM {{sales}}
