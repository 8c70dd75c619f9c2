WITH dated AS (
    SELECT timezone('UTC', time_position)::DATE AS event_date, centroid_id, score
    FROM scored_rows
    WHERE time_position IS NOT NULL
)
SELECT event_date, centroid_id, count(score) AS flight_count,
       count(score) / sum(count(score)) OVER (PARTITION BY event_date) AS day_share,
       sum(count(score)) OVER (PARTITION BY centroid_id) / sum(count(score)) OVER ()
           AS overall_share,
       avg(score) AS avg_anomaly_score
FROM (SELECT DISTINCT event_date, unnest(range(1, 6)) AS centroid_id FROM dated)
LEFT JOIN dated USING (event_date, centroid_id)
GROUP BY event_date, centroid_id
