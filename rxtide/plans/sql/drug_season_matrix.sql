SELECT drug_id, avg(units_sold) FILTER (season = 'Itumba') AS Itumba, avg(units_sold) FILTER (season = 'Icyi') AS Icyi,
       avg(units_sold) FILTER (season = 'Umuhindo') AS Umuhindo,
       avg(units_sold) FILTER (season = 'Urugaryi') AS Urugaryi,
       avg(units_sold) FILTER (season NOT IN ('Itumba', 'Icyi', 'Umuhindo', 'Urugaryi')) AS other
FROM {{labelled_sales}}
WHERE drug_id IS NOT NULL
GROUP BY drug_id
