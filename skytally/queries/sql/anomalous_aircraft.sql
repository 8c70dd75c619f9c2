SELECT icao24, count(*) AS scored_count, count(*) FILTER (anomalous) AS anomalous_count,
       max(round(score, 4)) FILTER (anomalous) AS max_anomaly_score,
       max(time_position) FILTER (anomalous) AS last_anomaly
FROM (
    SELECT *,
           100 * (rank() OVER (PARTITION BY centroid_id ORDER BY round(score, 4)) - 1)
               >= 99 * count(*) OVER (PARTITION BY centroid_id) AS anomalous
    FROM scored_rows
)
GROUP BY ALL
HAVING anomalous_count >= 2
