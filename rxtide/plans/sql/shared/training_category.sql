CASE $1 WHEN 'M01AB' THEN 'Anti-inflammatory' WHEN 'M01AE' THEN 'Propionic_derivatives'
        WHEN 'N02BA' THEN 'Salicylic_derivatives' WHEN 'N02BE' THEN 'Paracetamol_group'
        WHEN 'N02BB' THEN 'Paracetamol_group' WHEN 'N05B' THEN 'Anxiolytics' WHEN 'N05C' THEN 'Sleep_medications'
        WHEN 'R03' THEN 'Respiratory_drugs' WHEN 'R06' THEN 'Antihistamines' ELSE 'Other' END
