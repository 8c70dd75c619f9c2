-- Everything that could be loaded as a record, by the table and the row that it is in.
SELECT 'api_snapshots' AS source_table, 'state' AS form, poll_id AS id, position,
       json_object(
           'icao24', state[0],
           'callsign', regexp_replace(coalesce(state ->> 1, ''),
                                      '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
           'origin_country', state[2], 'time_position', state[3], 'last_contact', state[4],
           'longitude', state[5], 'latitude', state[6], 'baro_altitude', state[7],
           'on_ground', state[8], 'velocity', state[9], 'true_track', state[10],
           'vertical_rate', state[11], 'geo_altitude', state[13], 'squawk', state[14]
       ) AS record
FROM poll_states
WHERE usable
UNION ALL
SELECT source_table, 'flight', delivery_id, generate_subscripts(flights, 1), unnest(flights)
FROM (SELECT *, json_extract(message, '$.flights[*]') AS flights FROM deliveries)
UNION ALL
SELECT source_table, 'stamped', delivery_id, 0, message
FROM deliveries
WHERE message IS NOT NULL
UNION ALL
SELECT 'archive_files', 'stamped', row_number() OVER (ORDER BY object_path), 0,
       unnest(json_extract(try_cast(content AS JSON), '$[*]'))
FROM archive_files
