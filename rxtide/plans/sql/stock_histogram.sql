WITH stocks AS (
    SELECT pharmacy_name, available_stock::HUGEINT AS x, min(x) OVER own AS low, max(x) OVER own AS high
    FROM pharmacy_sales
    WHERE pharmacy_name IS NOT NULL AND available_stock IS NOT NULL
    WINDOW own AS (PARTITION BY pharmacy_name)
), counts AS (
    SELECT pharmacy_name, CASE WHEN low = high THEN 10 ELSE least(19, (x - low) * 20 // (high - low)) END AS bin_index,
           count(*) AS n
    FROM stocks
    GROUP BY ALL
), bins AS (
    SELECT pharmacy_name, low::DOUBLE - (low = high)::INTEGER / 2 AS start, greatest(high - low, 1) / 20 AS width,
           unnest(range(20)) AS bin_index
    FROM (SELECT DISTINCT pharmacy_name, low, high FROM stocks)
)
SELECT pharmacy_name, bin_index::INTEGER AS bin_index, start + width * bin_index AS bin_low,
       start + width * (bin_index + 1) AS bin_high, coalesce(n, 0) AS row_count
FROM bins LEFT JOIN counts USING (pharmacy_name, bin_index)
