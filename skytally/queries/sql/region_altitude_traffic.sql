SELECT geographic_region, altitude_zone, count(*) AS flight_count,
       count(DISTINCT icao24) AS unique_aircraft, round(avg(velocity) * 3.6, 1) AS avg_speed_kmh
FROM airborne_rows
GROUP BY ALL
ORDER BY geographic_region, flight_count DESC, altitude_zone
