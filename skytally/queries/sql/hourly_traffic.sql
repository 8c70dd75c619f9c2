SELECT hour_of_day, count(*) AS total_flights,
       count(DISTINCT origin_country) AS countries_represented,
       round(avg(velocity) * 3.6, 1) AS avg_speed_kmh,
       round(avg(baro_altitude)) + 0.0 AS avg_altitude_m
FROM airborne_rows
WHERE time_position IS NOT NULL
GROUP BY ALL
ORDER BY hour_of_day
