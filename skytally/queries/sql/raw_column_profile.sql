WITH cells AS (
    SELECT *, column_name IN ('longitude', 'latitude', 'baro_altitude', 'velocity', 'true_track',
                              'vertical_rate', 'geo_altitude') AS is_double
    FROM (SELECT COLUMNS(*)::VARCHAR FROM flights_raw)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(is_double) AS row_count, count(is_double) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count,
       count(DISTINCT if(is_double AND value = '-0.0', '0.0', value)) AS distinct_count,
       min(try_cast(value AS DOUBLE)) FILTER (is_double) AS min_value,
       max(try_cast(value AS DOUBLE)) FILTER (is_double) AS max_value
FROM (SELECT column_name FROM (DESCRIBE flights_raw))
LEFT JOIN cells USING (column_name)
GROUP BY ALL
