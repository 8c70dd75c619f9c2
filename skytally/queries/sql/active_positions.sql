SELECT icao24, callsign, origin_country, time_position, longitude, latitude, baro_altitude,
       velocity, true_track
FROM track_points
QUALIFY time_position = max(time_position) OVER (PARTITION BY icao24)
    AND NOT on_ground AND coalesce(velocity >= 0, true)
