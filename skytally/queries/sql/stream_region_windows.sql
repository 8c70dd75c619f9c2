SELECT *,
       CASE WHEN flight_count <= 50 THEN 'LOW'
            WHEN flight_count <= 200 THEN 'MEDIUM'
            WHEN flight_count <= 500 THEN 'HIGH'
            ELSE 'VERY_HIGH' END AS congestion_level
FROM (
    SELECT to_timestamp(opens) AS window_start, to_timestamp(opens + 900) AS window_end,
           geographic_region, count(*) AS flight_count,
           count(*) FILTER (epoch_us(ingestion_timestamp) - epoch_us(time_position) > 600e6)
               AS late_count
    FROM (
        SELECT *, (floor(epoch(time_position) / 300) - unnest([0, 1, 2])) * 300 AS opens
        FROM airborne_rows
        WHERE time_position IS NOT NULL
    )
    GROUP BY ALL
)
