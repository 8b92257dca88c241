WITH lines AS MATERIALIZED {{csv_lines}}, headers AS (
    SELECT file_id, names,
           ['Pharmacy_Name', 'Province', 'Drug_ID', 'ATC_Code', 'Date', 'units_sold', 'available_stock', 'Season',
            'Price_Per_Unit', 'Promotion', 'Effectiveness_Rating', 'Population_Density', 'Income_Level'] AS required
    FROM lines
    WHERE is_header
), wanted AS (
    SELECT *, unnest(list_distinct(names || required)) AS column_name FROM headers
)
SELECT wanted.file_id, column_name, any_value(list_contains(wanted.names, column_name)) AS is_present,
       any_value(list_contains(required, column_name)) AS is_required, count(line_no) AS data_rows,
       CASE WHEN is_present THEN data_rows - count(fields[list_position(wanted.names, column_name)]) END AS null_count,
       is_present AND (starts_with(column_name, 'Unnamed') OR 2 * null_count > data_rows) AS is_dropped,
       CASE WHEN NOT any_value(list_contains(wanted.names, 'units_sold')) THEN 'no_label'
            WHEN data_rows = 0 THEN 'empty' ELSE 'ok' END AS file_status
FROM wanted LEFT JOIN (FROM lines WHERE well_formed AND NOT is_header) AS data ON wanted.file_id = data.file_id
GROUP BY wanted.file_id, column_name
