SELECT altitude_zone, speed_category, count(*) AS flight_count,
       round(min(velocity) * 3.6, 1) AS min_speed_kmh,
       round(max(velocity) * 3.6, 1) AS max_speed_kmh,
       round(avg(velocity) * 3.6, 1) AS avg_speed_kmh
FROM airborne_rows
WHERE velocity IS NOT NULL
GROUP BY ALL
ORDER BY altitude_zone, flight_count DESC, speed_category
