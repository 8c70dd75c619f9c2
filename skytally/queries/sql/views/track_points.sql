SELECT * FROM latest_rows WHERE time_position IS NOT NULL
