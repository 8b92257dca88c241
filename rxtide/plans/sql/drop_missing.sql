WITH flags AS (
    SELECT row_id, [*COLUMNS(* EXCLUDE row_id)] AS filled
    FROM (SELECT row_id, COLUMNS(* EXCLUDE row_id) IS NOT NULL FROM {{sales}})
)
SELECT row_id, units_sold IS NOT NULL AS has_label, has_label AND season IS NOT NULL AS has_label_and_season,
       has_label AND pharmacy_name IS NOT NULL AND drug_id IS NOT NULL AND sale_date IS NOT NULL AS has_label_and_keys,
       list_bool_and(filled) AS is_complete
FROM pharmacy_sales JOIN flags USING (row_id)
WHERE list_bool_or(filled)
