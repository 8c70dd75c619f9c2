SELECT a.* EXCLUDE (source_table, form, id, position)
           REPLACE ('streaming' AS ingestion_source, received_at AS ingestion_timestamp),
       time_position IS NULL
           OR row_number() OVER (PARTITION BY icao24, time_position
                                 ORDER BY received_at, delivery_id, position) = 1 AS is_first
FROM accepted_records AS a
JOIN envelope_messages
  ON id = delivery_id AND source_table = 'envelope_messages' AND form = 'flight'
