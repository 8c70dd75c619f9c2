SELECT timezone('UTC', ingestion_timestamp)::DATE AS ingestion_date, ingestion_source,
       count(*) AS row_count,
       list(lag ORDER BY lag)[(row_count * 50 + 99) // 100] AS p50_seconds,
       list(lag ORDER BY lag)[(row_count * 99 + 99) // 100] AS p99_seconds,
       max(lag) AS max_seconds, count(*) FILTER (lag > 600) AS late_count,
       count(*) FILTER (lag < 0) AS future_count
FROM (
    SELECT *, (epoch_us(ingestion_timestamp) - epoch_us(time_position)) / 1e6 AS lag
    FROM flights_raw
    WHERE time_position IS NOT NULL
)
GROUP BY 1, 2
