SELECT a.* EXCLUDE (source_table, form, id, position)
FROM accepted_records AS a
ANTI JOIN flights_raw AS r
  ON r.icao24 = a.icao24
 AND r.time_position IS NOT DISTINCT FROM a.time_position
 AND r.ingestion_timestamp = a.ingestion_timestamp
WHERE source_table = 'archive_files'
QUALIFY row_number() OVER (
    PARTITION BY icao24, time_position, ingestion_timestamp
    ORDER BY callsign DESC NULLS LAST, origin_country DESC, last_contact DESC NULLS LAST,
             longitude DESC NULLS LAST, latitude DESC NULLS LAST, baro_altitude DESC NULLS LAST,
             on_ground DESC NULLS LAST, velocity DESC NULLS LAST, true_track DESC NULLS LAST,
             vertical_rate DESC NULLS LAST, geo_altitude DESC NULLS LAST, squawk DESC NULLS LAST,
             ingestion_source DESC
) = 1
