WITH requests AS MATERIALIZED (
    SELECT payload_id, record_index, kind, received_at, payload_id AS batch_id,
           row_number() OVER (ORDER BY payload_id, record_index) AS request_id,
           {{json_scalar('Pharmacy_Name')}} AS pharmacy_name, {{json_scalar('Province')}} AS province,
           {{json_scalar('Drug_ID')}} AS drug_id, {{json_scalar('ATC_Code')}} AS atc_code,
           {{json_scalar('Season')}} AS season, {{json_scalar('Date')}} AS target_date,
           {{json_scalar('s-Date')}} AS start_date, {{json_scalar('E-Date')}} AS end_date,
           {{json_scalar('available_stock')}} AS available_stock, {{json_scalar('Price_Per_Unit')}} AS price_per_unit,
           {{json_scalar('Promotion')}} AS promotion, {{json_scalar('Effectiveness_Rating')}} AS effectiveness_rating,
           {{json_scalar('Population_Density')}} AS population_density, {{json_scalar('Income_Level')}} AS income_level,
           {{json_scalar('expiration_date')}} AS expiration_date,
           {{json_scalar('stock_entry_timestamp')}} AS stock_entry_timestamp,
           {{json_scalar('Disease_Outbreak')}} AS disease_outbreak, {{json_scalar('Holiday_Week')}} AS holiday_week,
           {{json_scalar('Competitor_Count')}} AS competitor_count
    FROM {{payload_records}}
), validated AS MATERIALIZED {{validated_ranges(FROM requests WHERE kind = 'range')}}, demands AS (
    SELECT request_id, sum(final_prediction)::BIGINT AS predicted_demand
    FROM {{range_days(FROM validated)}} GROUP BY ALL
    UNION ALL
    SELECT request_id, {{demand_rule(disease_outbreak; holiday_week)}}
    FROM {{sanitized_points(FROM requests WHERE kind = 'point')}}
)
SELECT payload_id, requests.record_index, kind,
       CASE WHEN kind = 'range' THEN error_code WHEN kind <> 'point' THEN kind
            WHEN predicted_demand IS NULL THEN 'missing_field' END AS error_code,
       predicted_demand
FROM requests LEFT JOIN validated USING (request_id) LEFT JOIN demands USING (request_id)
