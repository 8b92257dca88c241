WITH records AS (
    SELECT 'range' AS kind, 50 AS largest, batch_id, record_index, error_code IS NOT NULL AS is_invalid,
           row_number() OVER (PARTITION BY batch_id, pharmacy_name, drug_id, {{trimmed(sent.start_date)}}
                              ORDER BY record_index) > 1 AS is_repeat
    FROM {{validated_ranges(FROM range_requests)}}
    UNION ALL
    SELECT 'point', 100, batch_id, record_index, status = 'rejected', false FROM {{score_point_requests}}
)
SELECT kind, batch_id, count(*) AS record_count,
       CASE WHEN count(*) > largest THEN 'too_large' WHEN bool_or(is_invalid) THEN 'invalid_record'
            WHEN bool_or(is_repeat) THEN 'duplicate' ELSE 'ok' END AS verdict,
       CASE verdict WHEN 'invalid_record' THEN min(record_index) FILTER (is_invalid)
                    WHEN 'duplicate' THEN min(record_index) FILTER (is_repeat) END AS first_offender
FROM records
GROUP BY kind, largest, batch_id
