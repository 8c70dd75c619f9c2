SELECT unnest(['data_cleaning_transform', 'data_cleaning_deduplicate']) AS job_name,
       unnest([count(*), count(time_position) FILTER (is_older)]) AS record_count,
       'SUCCESS' AS status, NULL::VARCHAR AS error_message
FROM (
    SELECT time_position,
           ingestion_timestamp < max(ingestion_timestamp) OVER (PARTITION BY icao24, time_position)
               AS is_older
    FROM valid_rows
)
