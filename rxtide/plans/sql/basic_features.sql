WITH lagged AS (
    SELECT *, lag(units_sold, 1) OVER sequence AS one_back, lag(units_sold, 2) OVER sequence AS two_back
    FROM {{sales}} SEMI JOIN {{drop_missing}} USING (row_id)
    WINDOW sequence AS (ORDER BY sale_date NULLS LAST, row_id)
), kept AS (
    SELECT row_id, [units_sold, one_back, two_back] AS three, month(sale_date) AS sale_month,
           dayofyear(sale_date) AS day_of_year, available_stock, price_per_unit, promotion, effectiveness_rating,
           disease_outbreak, competitor_count, time_on_market, holiday_week, availability_score
    FROM lagged
    WHERE list_count(three) = 3
)
SELECT row_id, three[1] AS units_sold, three[2] AS lag_1_units_sold, list_avg(three) AS rolling_mean_3,
       list_stddev_samp(three) AS rolling_std_3,
       CASE WHEN 2 * count(COLUMNS(* EXCLUDE (row_id, three))) OVER () >= count(*) OVER ()
            THEN coalesce(COLUMNS(* EXCLUDE (row_id, three)),
                median(COLUMNS(* EXCLUDE (row_id, three))::DOUBLE) OVER ())
       END
FROM kept
