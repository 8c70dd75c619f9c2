SELECT origin_country, count(*) AS total_flights, count(DISTINCT icao24) AS unique_aircraft,
       round(avg(velocity) * 3.6, 1) AS avg_speed_kmh,
       round(avg(baro_altitude)) + 0.0 AS avg_altitude_m
FROM airborne_rows
GROUP BY ALL
ORDER BY total_flights DESC, origin_country
LIMIT 10
