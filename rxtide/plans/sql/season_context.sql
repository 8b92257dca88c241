SELECT row_id, {{season_of(sale_date)}} AS calendar_season, coalesce({{season_number(season)}}, 1) AS season_numeric,
       {{training_category(atc_code)}} AS training_category, {{serving_category(atc_code)}} AS serving_category,
       {{training_multiplier(atc_code; season)}}::DOUBLE AS training_multiplier,
       {{serving_multiplier(atc_code; season)}}::DOUBLE AS serving_multiplier,
       {{season_period(calendar_season)}} AS season_period,
       CASE calendar_season WHEN 'Itumba' THEN 'Long rains: fever and airway complaints run high'
                            WHEN 'Icyi' THEN 'Long dry spell: the quietest months for illness'
                            WHEN 'Umuhindo' THEN 'Short rains: fever and airway complaints peak'
                            WHEN 'Urugaryi' THEN 'Short dry spell: year-end stress and poor sleep' END AS risk_profile
FROM pharmacy_sales
