CASE WHEN json_type(item, '/' || $1) = 'VARCHAR' THEN json_extract_string(item, '/' || $1) END
