CASE $1 WHEN 'M01AB' THEN 'Anti_Inflammatory' WHEN 'M01AE' THEN 'Propionic_Acid'
        WHEN 'N02BA' THEN 'Salicylic_Acid' WHEN 'N02BE' THEN 'Paracetamol_Group'
        WHEN 'N02BB' THEN 'Paracetamol_Group' WHEN 'N05B' THEN 'Anxiolytics' WHEN 'N05C' THEN 'Sleep_Medications'
        WHEN 'R03' THEN 'Respiratory_Drugs' WHEN 'R06' THEN 'Antihistamines' ELSE 'General' END
