SELECT l.* REPLACE (
           if(w.icao24 IS NULL, l.callsign, w.callsign) AS callsign,
           if(w.icao24 IS NULL, l.velocity, w.velocity) AS velocity,
           if(w.icao24 IS NULL, l.baro_altitude, w.baro_altitude) AS baro_altitude,
           coalesce(w.ingestion_timestamp, l.ingestion_timestamp) AS ingestion_timestamp
       )
FROM labelled_rows AS l
LEFT JOIN latest_rows AS w
  ON w.icao24 = l.icao24
 AND w.time_position = l.time_position
 AND w.ingestion_timestamp > l.ingestion_timestamp
