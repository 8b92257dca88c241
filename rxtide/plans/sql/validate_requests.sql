SELECT request_id, error_code IS NULL AS is_valid, error_code FROM {{validated_ranges(FROM range_requests)}}
