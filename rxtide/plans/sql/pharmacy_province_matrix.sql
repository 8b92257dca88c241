SELECT pharmacy_name, avg(units_sold) FILTER (province = 'Kigali') AS Kigali,
       avg(units_sold) FILTER (province = 'Northern') AS Northern,
       avg(units_sold) FILTER (province = 'Southern') AS Southern,
       avg(units_sold) FILTER (province = 'Eastern') AS Eastern,
       avg(units_sold) FILTER (province = 'Western') AS Western,
       avg(units_sold) FILTER (province NOT IN ('Kigali', 'Northern', 'Southern', 'Eastern', 'Western')) AS other
FROM {{labelled_sales}}
WHERE pharmacy_name IS NOT NULL
GROUP BY pharmacy_name
