CASE WHEN json_type(item, '/' || $1) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
     THEN json_extract_string(item, '/' || $1) END
