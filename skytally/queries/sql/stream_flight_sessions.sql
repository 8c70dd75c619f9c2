WITH marked AS (
    SELECT *,
           epoch_us(time_position)
               - epoch_us(lag(time_position) OVER (PARTITION BY icao24 ORDER BY time_position))
               > 1800e6 AS opens
    FROM airborne_rows
    WHERE time_position IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY icao24 ORDER BY time_position) AS session
    FROM marked
)
SELECT icao24, min(time_position) AS first_seen, max(time_position) AS last_seen,
       count(*) AS report_count, max(baro_altitude) AS max_altitude_m
FROM numbered
GROUP BY icao24, session
