SELECT DISTINCT request_id, drug_category, seasonality, price_sensitivity
FROM (SELECT request_id, unnest(drug_categories) AS drug_category FROM market_requests)
JOIN (
    VALUES ('Paracetamol_Group', 'High', 'High in low-income areas'), ('Respiratory_Drugs', 'Very High', 'Medium'),
           ('Anti_Inflammatory', 'Moderate', 'Medium to high')
) AS patterns(drug_category, seasonality, price_sensitivity) USING (drug_category)
