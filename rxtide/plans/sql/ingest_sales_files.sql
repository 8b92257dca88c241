WITH lines AS (
    SELECT *, CASE WHEN NOT list_contains(names, 'units_sold') THEN 'no_label'
                   WHEN NOT well_formed THEN 'malformed' ELSE 'ok' END AS status
    FROM {{csv_lines}}
    WHERE NOT is_header
), texts AS MATERIALIZED (
    SELECT file_id, line_no, status, CASE WHEN status = 'ok' THEN list_transform(
        ['Pharmacy_Name', 'Province', 'Drug_ID', 'ATC_Code', 'Date', 'units_sold', 'available_stock', 'Season',
         'Price_Per_Unit', 'Promotion', 'Effectiveness_Rating', 'Population_Density', 'Income_Level', 'sale_timestamp',
         'stock_entry_timestamp', 'expiration_date', 'Disease_Outbreak', 'Supply_Chain_Delay', 'Competitor_Count',
         'Time_On_Market', 'Holiday_Week', 'Availability_Score', 'Center_Type'],
        lambda name: fields[list_position(names, name)]) END AS f
    FROM lines
)
SELECT file_id, line_no, status, f[1] AS pharmacy_name, f[2] AS province, f[3] AS drug_id, f[4] AS atc_code,
       {{moment(f[5])}}::DATE AS sale_date, {{whole_number(f[6])}} AS units_sold,
       {{whole_number(f[7])}} AS available_stock, f[8] AS season, {{number(f[9])}} AS price_per_unit,
       try_cast({{whole_number(f[10])}} AS INTEGER) AS promotion,
       try_cast({{whole_number(f[11])}} AS INTEGER) AS effectiveness_rating,
       f[12] AS population_density, f[13] AS income_level, {{moment(f[14])}} AS sale_timestamp,
       {{moment(f[15])}} AS stock_entry_timestamp, {{moment(f[16])}} AS expiration_date,
       {{number(f[17])}} AS disease_outbreak, f[18] AS supply_chain_delay,
       try_cast({{whole_number(f[19])}} AS INTEGER) AS competitor_count,
       try_cast({{whole_number(f[20])}} AS INTEGER) AS time_on_market,
       try_cast({{whole_number(f[21])}} AS INTEGER) AS holiday_week,
       {{number(f[22])}} AS availability_score, f[23] AS center_type
FROM texts
