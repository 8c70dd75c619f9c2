SELECT floor(takeoff.earlier.lon)::INT AS from_lon, floor(takeoff.earlier.lat)::INT AS from_lat,
       floor(landing.longitude)::INT AS to_lon, floor(landing.latitude)::INT AS to_lat,
       count(*) AS trip_count, count(DISTINCT icao24) AS unique_aircraft,
       avg(epoch_us(landing.time_position) - epoch_us(takeoff.earlier.time)) / 6e7 AS avg_minutes
FROM leg_points AS takeoff
JOIN leg_points AS landing USING (icao24, leg)
WHERE takeoff.opens AND takeoff.earlier.on_ground AND takeoff.gap <= 1800
  AND landing.on_ground AND NOT landing.earlier.on_ground AND landing.gap <= 1800
GROUP BY ALL
