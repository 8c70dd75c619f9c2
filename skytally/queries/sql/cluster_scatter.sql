SELECT floor(velocity / 10)::BIGINT * 10 AS velocity_from,
       floor(baro_altitude / 500)::BIGINT * 500 AS altitude_from, centroid_id,
       count(*) AS flight_count, max(score) AS max_anomaly_score
FROM scored_rows
GROUP BY ALL
