WITH stays AS (
    SELECT icao24, geographic_region, to_timestamp(hour * 3600) AS hour_start,
           greatest(since, hour_start) AS enters,
           least(time_position, to_timestamp((hour + 1) * 3600)) AS leaves
    FROM (
        SELECT icao24, earlier['region'] AS geographic_region, earlier['time'] AS since,
               time_position,
               unnest(generate_series(epoch_us(earlier['time']) // 3600000000,
                                      epoch_us(time_position) // 3600000000)) AS hour
        FROM leg_points
        WHERE NOT on_ground AND NOT opens
    )
    WHERE enters < leaves
), peaks AS (
    SELECT geographic_region, hour_start, count(*) AS peak_aircraft, peak_time
    FROM (SELECT DISTINCT geographic_region, hour_start, enters AS peak_time FROM stays)
    JOIN stays USING (geographic_region, hour_start)
    WHERE enters <= peak_time AND peak_time < leaves
    GROUP BY geographic_region, hour_start, peak_time
    QUALIFY row_number() OVER (PARTITION BY geographic_region, hour_start
                               ORDER BY peak_aircraft DESC, peak_time) = 1
)
SELECT geographic_region, hour_start,
       sum(epoch_us(leaves) - epoch_us(enters)) / 1e6 AS flight_seconds,
       count(DISTINCT icao24) AS unique_aircraft, peak_aircraft, peak_time
FROM stays JOIN peaks USING (geographic_region, hour_start)
GROUP BY ALL
