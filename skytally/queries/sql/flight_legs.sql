SELECT icao24, min(time_position) AS leg_start, max(time_position) AS leg_end,
       count(*) AS point_count, round(sum(if(opens, 0, metres)) / 1000, 3) AS distance_km,
       max(baro_altitude) AS max_altitude_m,
       arg_min(callsign, time_position) FILTER (callsign <> '') AS callsign
FROM leg_points
WHERE NOT on_ground
GROUP BY icao24, leg
