WITH answers AS (
    SELECT 'range' AS kind, batch_id, total_demand AS prediction, confidence
    FROM {{answer_range_requests}} JOIN range_requests USING (request_id)
    UNION ALL
    SELECT 'point', batch_id, predicted_demand, NULL FROM {{score_point_requests}}
)
SELECT kind, batch_id, count(*) AS total_records, count(prediction) AS succeeded, total_records - succeeded AS failed,
       {{nearest_even(1000 * succeeded; total_records)}} / 10 AS success_pct,
       min(prediction) AS min_prediction, max(prediction) AS max_prediction, avg(prediction) AS mean_prediction,
       list(prediction ORDER BY prediction NULLS LAST)[succeeded // 2 + 1] AS median_prediction,
       min(confidence) AS min_confidence, max(confidence) AS max_confidence, avg(confidence) AS mean_confidence
FROM answers
GROUP BY kind, batch_id
