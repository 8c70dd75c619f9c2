SELECT icao24, callsign, origin_country, velocity, baro_altitude, vertical_rate, geographic_region,
       centroid_id AS predicted_cluster_id, round(score, 4) AS anomaly_score
FROM scored_rows
ORDER BY anomaly_score DESC, 1, 2 NULLS FIRST, 3, 4, 5, 6, 7
LIMIT 50
