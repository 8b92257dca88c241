WITH tokens AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),', 1) AS raw
    FROM export_lines
), split AS (
    SELECT *, CASE WHEN array_to_string(raw, ',') = line_text THEN list_transform(raw, lambda field:
               CASE WHEN field LIKE '"%' THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"', '\1'), '""', '"')
                    ELSE field END) END AS fields
    FROM tokens
)
SELECT line.file_id, line.line_no, line.is_header, coalesce(header.fields, []) AS names,
       coalesce(len(line.fields) <= len(header.fields), false) AS well_formed,
       list_transform(line.fields, lambda field:
           CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL') THEN field END) AS fields
FROM split AS line JOIN split AS header ON line.file_id = header.file_id AND header.is_header
WHERE line.is_header OR line.line_text <> ''
