WITH stored AS (
    SELECT to_timestamp(floor(epoch(ingestion_timestamp) / 3600) * 3600) AS hour_start,
           ingestion_source, count(*) AS stored_rows
    FROM flights_raw
    GROUP BY ALL
), claimed AS (
    SELECT to_timestamp(floor(epoch(execution_timestamp) / 3600) * 3600) AS hour_start,
           if(pipeline = 'batch_ingestion', 'batch', 'streaming') AS ingestion_source,
           count(*) AS entries, sum(record_count)::BIGINT AS claimed_rows
    FROM activity_log
    WHERE status = 'SUCCESS' AND pipeline IN ('batch_ingestion', 'stream_subscriber')
    GROUP BY ALL
)
SELECT hour_start, ingestion_source, coalesce(stored_rows, 0) AS raw_rows,
       coalesce(entries, 0) AS log_entries, coalesce(claimed_rows, 0) AS logged_rows,
       raw_rows - logged_rows AS unlogged_rows
FROM stored
FULL JOIN claimed USING (hour_start, ingestion_source)
