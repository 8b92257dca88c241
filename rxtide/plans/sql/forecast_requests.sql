WITH validated AS MATERIALIZED {{validated_ranges(FROM range_requests)}}
SELECT * FROM {{range_days(FROM validated)}}
