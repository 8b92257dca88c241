WITH ranges AS (
    SELECT *, list_filter(
        [if(sent.pharmacy_name IS NULL, 'pharmacy_name', NULL), if(sent.drug_id IS NULL, 'drug_id', NULL),
         if(sent.start_date IS NULL, 'start_date', NULL), if(sent.end_date IS NULL, 'end_date', NULL),
         if(sent.season IS NULL, 'season', NULL)],
        lambda name: name IS NOT NULL) AS missing_fields
    FROM {{typed_ranges(FROM range_requests)}}
), points AS (
    SELECT *, list_filter(
        [if(pharmacy_name IS NULL, 'pharmacy_name', NULL), if(province IS NULL, 'province', NULL),
         if(drug_id IS NULL, 'drug_id', NULL), if(target_date IS NULL, 'target_date', NULL)],
        lambda name: name IS NOT NULL) AS missing_fields
    FROM point_requests
)
SELECT 'range' AS kind, request_id, missing_fields, CASE
    WHEN len(missing_fields) > 0 THEN 'missing_field'
    WHEN {{season_number(sent.season)}} IS NULL THEN 'bad_season'
    WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_date'
    WHEN start_date > end_date THEN 'date_order'
    WHEN list_count([available_stock, price_per_unit, effectiveness_rating])
        < list_count([sent.available_stock, sent.price_per_unit, sent.effectiveness_rating]) THEN 'bad_number'
END AS error_code
FROM ranges
UNION ALL
SELECT 'point', request_id, missing_fields, CASE WHEN len(missing_fields) > 0 THEN 'missing_field' END FROM points
