SELECT origin_country, geographic_region, count(*) AS flight_count,
       round(avg(velocity) * 3.6, 1) AS avg_speed_kmh,
       round(avg(baro_altitude)) + 0.0 AS avg_altitude_m,
       CASE WHEN flight_count <= 50 THEN 'LOW'
            WHEN flight_count <= 200 THEN 'MEDIUM'
            WHEN flight_count <= 500 THEN 'HIGH'
            ELSE 'VERY_HIGH' END AS congestion_level
FROM airborne_rows
GROUP BY origin_country, geographic_region
ORDER BY flight_count DESC, origin_country, geographic_region
LIMIT 20
