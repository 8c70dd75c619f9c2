-- Each point with the one before it: among all points, and among those with a ground flag.
SELECT *,
       lag({'time': time_position, 'lon': longitude, 'lat': latitude, 'on_ground': on_ground,
            'callsign': callsign, 'region': geographic_region})
           OVER (PARTITION BY among, icao24 ORDER BY time_position) AS earlier,
       (epoch_us(time_position) - epoch_us(earlier['time'])) / 1e6 AS gap,
       2 * 6371000 * asin(sqrt(least(1,
           sin(radians(latitude - earlier['lat']) / 2) ^ 2
           + cos(radians(earlier['lat'])) * cos(radians(latitude))
             * sin(radians(longitude - earlier['lon']) / 2) ^ 2))) AS metres
FROM (
    SELECT *, 'all' AS among FROM track_points
    UNION ALL
    SELECT *, 'flagged' FROM track_points WHERE on_ground IS NOT NULL
)
