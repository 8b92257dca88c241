WITH bodies AS (
    SELECT DISTINCT payload_id, received_at, try_cast(CASE WHEN json_valid(body) THEN body END AS JSON) AS body
    FROM request_payloads
), lists AS (
    SELECT payload_id, received_at, CASE
        WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
        WHEN json_exists(body, '$.records') THEN json_extract(body, '$.records[*]')
        WHEN json_exists(body, '$.predictions') THEN json_extract(body, '$.predictions[*]')
        WHEN len(json_keys(body)) > 0 THEN [body]
    END AS items
    FROM bodies
), records AS (
    SELECT payload_id, received_at, unnest(range(len(items)))::INTEGER AS record_index, unnest(items) AS item FROM lists
)
SELECT *, CASE WHEN json_type(item) IS DISTINCT FROM 'OBJECT' THEN 'bad_record'
               WHEN json_type(item, '/s-Date') <> 'NULL' AND json_type(item, '/E-Date') <> 'NULL' THEN 'range'
               ELSE 'point' END AS kind
FROM records
UNION ALL
SELECT payload_id, received_at, -1, NULL, 'bad_payload' FROM lists WHERE coalesce(len(items), 0) = 0
