WITH points AS (
    SELECT *, epoch_us(time_position) AS micros
    FROM track_points
    WHERE NOT on_ground AND baro_altitude IS NOT NULL
), pairs AS (
    SELECT a.icao24 AS icao24_a, b.icao24 AS icao24_b,
           least(a.time_position, b.time_position) AS sooner,
           greatest(a.time_position, b.time_position) AS later,
           2 * 6371000 * asin(sqrt(least(1,
               sin(radians(b.latitude - a.latitude) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS metres
    FROM points AS a
    JOIN points AS b ON b.micros BETWEEN a.micros - 15000000 AND a.micros + 15000000
    WHERE a.icao24 < b.icao24 AND abs(a.baro_altitude - b.baro_altitude) < 300
)
SELECT icao24_a, icao24_b, count(*) AS meeting_count, min(sooner) AS first_time,
       max(later) AS last_time, round(min(metres)) AS min_distance_m
FROM pairs
WHERE metres <= 9260
GROUP BY ALL
