WITH means AS (
    SELECT scope, subject, avg(units_sold) FILTER (level = 1) AS none_mean,
           avg(units_sold) FILTER (level = 2) AS low_mean, avg(units_sold) FILTER (level = 3) AS medium_mean,
           avg(units_sold) FILTER (level = 4) AS high_mean, high_mean / nullif(none_mean, 0) AS response
    FROM (
        SELECT units_sold, ceil(disease_outbreak * 2) AS level, unnest(['class', 'top_drug']) AS scope,
               unnest([atc_code, CASE WHEN sales_rank <= 10 THEN drug_id END]) AS subject
        FROM {{labelled_sales}} LEFT JOIN {{drug_ranking}} USING (drug_id)
    )
    WHERE subject IS NOT NULL
    GROUP BY scope, subject
)
SELECT *, CASE WHEN response IS NOT NULL
               THEN row_number() OVER (PARTITION BY scope ORDER BY response DESC NULLS LAST, subject)
          END::INTEGER AS response_rank
FROM means
