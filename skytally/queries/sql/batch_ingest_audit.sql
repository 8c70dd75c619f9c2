SELECT poll_id, fetched_at AS execution_timestamp, 'batch_ingestion' AS job_name,
       coalesce(records, 0) AS record_count,
       CASE WHEN NOT answered OR fault IS NOT NULL THEN 'FAILED'
            WHEN records IS NULL THEN 'WARNING'
            ELSE 'SUCCESS' END AS status,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'FETCH_FAILED'
            WHEN NOT answered THEN 'BAD_JSON'
            WHEN records IS NULL THEN 'No flights returned from API'
            ELSE fault END AS error_message
FROM polls
LEFT JOIN load_verdicts ON id = poll_id AND form = 'state'
