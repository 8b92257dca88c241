SELECT request_id, CASE WHEN accepted.request_id IS NULL THEN 'rejected' ELSE 'ok' END AS status,
       accepted.* EXCLUDE request_id
FROM point_requests LEFT JOIN {{sanitized_points(FROM point_requests)}} AS accepted USING (request_id)
