SELECT icao24, min(time_position) AS first_seen, max(time_position) AS last_seen,
       count(*) AS report_count, count(*) FILTER (NOT on_ground) AS airborne_count,
       last(callsign ORDER BY time_position, ingestion_timestamp, callsign)
           FILTER (callsign <> '') AS last_callsign
FROM flights_raw
WHERE icao24 IS NOT NULL AND time_position IS NOT NULL
GROUP BY ALL
