WITH codes AS (
    SELECT icao24, time_position, last(squawk ORDER BY ingestion_timestamp, squawk) AS squawk
    FROM flights_raw
    WHERE icao24 IS NOT NULL AND time_position IS NOT NULL AND squawk <> ''
    GROUP BY ALL
), marked AS (
    SELECT *,
           lag(squawk) OVER track <> squawk
               OR epoch_us(time_position) - epoch_us(lag(time_position) OVER track) > 1800e6
               AS opens
    FROM codes
    WINDOW track AS (PARTITION BY icao24 ORDER BY time_position)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY icao24 ORDER BY time_position) AS episode
    FROM marked
)
SELECT icao24, min(time_position) AS started_at, max(time_position) AS ended_at, squawk,
       count(*) AS report_count
FROM numbered
WHERE squawk IN ('7500', '7600', '7700')
GROUP BY icao24, episode, squawk
