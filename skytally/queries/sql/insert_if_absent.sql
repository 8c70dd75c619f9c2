SELECT * EXCLUDE (is_first)
FROM envelope_rows
ANTI JOIN flights_raw USING (icao24, time_position)
WHERE is_first
