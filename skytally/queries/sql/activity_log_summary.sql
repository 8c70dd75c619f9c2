SELECT log_date, pipeline AS job_name, count(*) AS entry_count,
       count(*) FILTER (status = 'SUCCESS') AS success_count,
       count(*) FILTER (status = 'WARNING') AS warning_count,
       count(*) FILTER (status = 'FAILED') AS failed_count,
       coalesce(sum(record_count) FILTER (status = 'SUCCESS'), 0)::BIGINT AS records_written,
       max(execution_timestamp) FILTER (status = 'SUCCESS') AS last_success,
       first(error_message ORDER BY alike DESC, error_message)
           FILTER (status = 'FAILED' AND error_message IS NOT NULL) AS top_error
FROM (
    SELECT *, timezone('UTC', execution_timestamp)::DATE AS log_date,
           count(*) OVER (PARTITION BY log_date, pipeline, status, error_message) AS alike
    FROM activity_log
)
GROUP BY ALL
