SELECT row_id, coalesce(pharmacy, 0) AS pharmacy_label, coalesce(place, 0) AS province_label,
       coalesce(drug, 0) AS drug_label, coalesce(pharmacy, -1) AS pharmacy_ordinal,
       coalesce(place, -1) AS province_ordinal, coalesce(drug, -1) AS drug_ordinal
FROM (
    SELECT row_id, {{ordinal_code(pharmacy_name)}} AS pharmacy, {{ordinal_code(province)}} AS place,
           {{ordinal_code(drug_id)}} AS drug
    FROM pharmacy_sales
)
