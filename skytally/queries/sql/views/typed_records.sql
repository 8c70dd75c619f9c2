SELECT source_table, form, id, position,
       record ->> 'icao24' AS icao24,
       record ->> 'callsign' AS callsign,
       record ->> 'origin_country' AS origin_country,
       try(to_timestamp((record ->> 'time_position')::DOUBLE)) AS time_position,
       try(to_timestamp((record ->> 'last_contact')::DOUBLE)) AS last_contact,
       try_cast(record ->> 'longitude' AS DOUBLE) AS longitude,
       try_cast(record ->> 'latitude' AS DOUBLE) AS latitude,
       try_cast(record ->> 'baro_altitude' AS DOUBLE) AS baro_altitude,
       try_cast(record ->> 'on_ground' AS BOOLEAN) AS on_ground,
       try_cast(record ->> 'velocity' AS DOUBLE) AS velocity,
       try_cast(record ->> 'true_track' AS DOUBLE) AS true_track,
       try_cast(record ->> 'vertical_rate' AS DOUBLE) AS vertical_rate,
       try_cast(record ->> 'geo_altitude' AS DOUBLE) AS geo_altitude,
       record ->> 'squawk' AS squawk,
       record ->> 'ingestion_source' AS ingestion_source,
       try_cast(record ->> 'ingestion_timestamp' AS TIMESTAMPTZ) AS ingestion_timestamp,
       [name
        FOR name IN ['icao24', 'origin_country']
                    || if(form = 'stamped', ['ingestion_source', 'ingestion_timestamp'], [])
        IF (record ->> name) IS NULL][1] AS missing_column,
       [pair[1]
        FOR pair IN [
            ('time_position', isfinite(time_position)), ('last_contact', isfinite(last_contact)),
            ('longitude', isfinite(longitude)), ('latitude', isfinite(latitude)),
            ('baro_altitude', isfinite(baro_altitude)), ('on_ground', on_ground IS NOT NULL),
            ('velocity', isfinite(velocity)), ('true_track', isfinite(true_track)),
            ('vertical_rate', isfinite(vertical_rate)), ('geo_altitude', isfinite(geo_altitude)),
            ('ingestion_timestamp', form <> 'stamped' OR isfinite(ingestion_timestamp))]
        IF (record ->> pair[1]) IS NOT NULL AND pair[2] IS NOT TRUE][1] AS unfit_column
FROM json_records
