WITH texts AS MATERIALIZED (
    SELECT payload_id, record_index, kind, {{json_text('Pharmacy_Name')}} AS pharmacy_name,
           {{json_text('Province')}} AS province, {{json_text('Drug_ID')}} AS drug_id,
           {{json_text('ATC_Code')}} AS atc_code, {{json_text('Season')}} AS season,
           {{json_text('Date')}} AS target_date,
           {{json_text('s-Date')}} AS start_date, {{json_text('E-Date')}} AS end_date,
           {{json_scalar('available_stock')}} AS stock, {{json_scalar('Price_Per_Unit')}} AS price
    FROM {{payload_records}}
)
SELECT * EXCLUDE (stock, price), {{number(stock)}} AS available_stock, {{number(price)}} AS price_per_unit FROM texts
