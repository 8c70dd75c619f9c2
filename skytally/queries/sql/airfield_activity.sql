WITH movements AS (
    SELECT floor(if(on_ground, longitude, earlier.lon))::INT AS cell_lon,
           floor(if(on_ground, latitude, earlier.lat))::INT AS cell_lat,
           to_timestamp(floor(epoch(time_position) / 3600) * 3600) AS hour, on_ground,
           count(*) OVER (PARTITION BY cell_lon, cell_lat, hour) AS in_hour
    FROM track_steps
    WHERE among = 'flagged' AND earlier.on_ground <> on_ground AND gap <= 600
)
SELECT cell_lon, cell_lat, count(*) FILTER (NOT on_ground) AS takeoffs,
       count(*) FILTER (on_ground) AS landings, max(in_hour) AS peak_movements,
       first(hour ORDER BY in_hour DESC, hour) AS peak_start
FROM movements
GROUP BY ALL
