SELECT icao24, callsign, time_position, longitude, latitude, baro_altitude, velocity,
       on_ground IS FALSE AND coalesce(velocity >= 0, true) AS is_active,
       count(*) OVER (PARTITION BY icao24) AS report_count
FROM ranked_rows
WHERE time_position IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY time_position DESC, age) = 1
