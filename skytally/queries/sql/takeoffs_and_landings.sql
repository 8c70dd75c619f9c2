SELECT icao24, time_position AS event_time, earlier.time AS previous_time,
       if(on_ground, 'LANDING', 'TAKEOFF') AS movement,
       if(on_ground, longitude, earlier.lon) AS longitude,
       if(on_ground, latitude, earlier.lat) AS latitude,
       if(on_ground, earlier.callsign, callsign) AS callsign
FROM track_steps
WHERE among = 'flagged' AND earlier.on_ground <> on_ground AND gap <= 600
