-- The versions of each report, numbered from the newest.
SELECT *,
       row_number() OVER (
           PARTITION BY icao24, time_position
           ORDER BY ingestion_timestamp DESC, callsign DESC NULLS LAST, origin_country DESC,
                    last_contact DESC NULLS LAST, longitude DESC, latitude DESC,
                    baro_altitude DESC NULLS LAST, on_ground DESC NULLS LAST,
                    velocity DESC NULLS LAST, true_track DESC NULLS LAST,
                    vertical_rate DESC NULLS LAST, geo_altitude DESC NULLS LAST,
                    squawk DESC NULLS LAST, ingestion_source DESC
       ) AS age
FROM labelled_rows
