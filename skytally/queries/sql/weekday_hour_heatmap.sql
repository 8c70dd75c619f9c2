SELECT day_of_week, hour_of_day, count(icao24) AS flight_count,
       count(DISTINCT epoch_us(time_position) || ' ' || icao24) AS distinct_reports,
       count(DISTINCT icao24) AS unique_aircraft, avg(velocity) * 3.6 AS avg_speed_kmh
FROM (SELECT range // 24 + 1 AS day_of_week, range % 24 AS hour_of_day FROM range(168))
LEFT JOIN airborne_rows USING (day_of_week, hour_of_day)
GROUP BY ALL
