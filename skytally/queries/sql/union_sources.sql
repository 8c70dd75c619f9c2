SELECT load_path, count(*) AS row_count,
       count(DISTINCT report) AS report_count,
       count(DISTINCT report) FILTER (paths = 1) AS exclusive_count
FROM (
    SELECT load_path, epoch_us(time_position) || ' ' || icao24 AS report,
           count(DISTINCT load_path) OVER (PARTITION BY icao24, time_position) AS paths
    FROM (
        SELECT 'stored' AS load_path, icao24, time_position FROM flights_raw
        UNION ALL SELECT 'batch', icao24, time_position FROM batch_rows
        UNION ALL SELECT 'envelope', icao24, time_position FROM envelope_rows
        UNION ALL SELECT 'flat', icao24, time_position FROM flat_rows
    )
)
GROUP BY ALL
