WITH cells AS {{numeric_cells}}
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS pair_count, {{pearson(a.x; b.x)}} AS correlation
FROM cells AS a JOIN cells AS b USING (row_id)
GROUP BY ALL
