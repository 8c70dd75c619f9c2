SELECT table_name, column_name, ordinal_position::INT AS column_position,
       CASE WHEN data_type = 'VARCHAR' THEN 'string'
            ELSE lower(split_part(data_type, ' ', 1)) END AS data_type,
       column_name IN ('icao24', 'origin_country', 'ingestion_source', 'ingestion_timestamp',
                       'execution_timestamp', 'pipeline', 'status') AS required,
       if(table_name = 'flights_raw', (SELECT count(*) FROM flights_raw), 0) AS row_count
FROM information_schema.columns
WHERE table_name IN ('flights_raw', 'activity_log')
