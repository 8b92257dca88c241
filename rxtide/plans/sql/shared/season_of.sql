CASE WHEN month($1) IN (3, 4, 5) THEN 'Itumba' WHEN month($1) IN (6, 7, 8) THEN 'Icyi'
     WHEN month($1) IN (9, 10, 11) THEN 'Umuhindo' WHEN month($1) IN (12, 1, 2) THEN 'Urugaryi' END
