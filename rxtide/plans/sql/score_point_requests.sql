SELECT request_id, batch_id, record_index, status,
       CASE WHEN status = 'ok' THEN {{demand_rule(disease_outbreak; holiday_week)}} END AS predicted_demand
FROM {{sanitize_requests}} JOIN (SELECT request_id, batch_id, record_index FROM point_requests) USING (request_id)
