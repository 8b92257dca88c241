SELECT request_id, batch_id, record_index, received_at::DATE AS received, sent,
       {{trimmed(sent.pharmacy_name)}} AS pharmacy_name, {{trimmed(sent.province)}} AS province,
       {{trimmed(sent.drug_id)}} AS drug_id, {{trimmed(sent.atc_code)}} AS atc_code, {{trimmed(sent.season)}} AS season,
       lower({{trimmed(sent.population_density)}}) AS population_density,
       lower({{trimmed(sent.income_level)}}) AS income_level,
       {{number(sent.available_stock)}} AS available_stock, {{number(sent.price_per_unit)}} AS price_per_unit,
       {{number(sent.promotion)}} AS promotion, {{number(sent.effectiveness_rating)}} AS effectiveness_rating,
       {{moment(sent.start_date)}}::DATE AS start_date, {{moment(sent.end_date)}}::DATE AS end_date,
       {{moment(sent.expiration_date)}}::DATE AS expiry, {{moment(sent.stock_entry_timestamp)}} AS entry
FROM $1 AS sent
