SELECT geographic_region, hour_of_day,
       row_number() OVER (slot ORDER BY flight_count DESC, origin_country)::INT AS route_rank,
       origin_country, flight_count, unique_aircraft,
       flight_count / sum(flight_count) OVER slot AS traffic_share,
       CASE WHEN flight_count <= 50 THEN 'LOW'
            WHEN flight_count <= 200 THEN 'MEDIUM'
            WHEN flight_count <= 500 THEN 'HIGH'
            ELSE 'VERY_HIGH' END AS congestion_level
FROM (
    SELECT geographic_region, hour_of_day, origin_country, count(*) AS flight_count,
           count(DISTINCT icao24) AS unique_aircraft
    FROM airborne_rows
    WHERE time_position IS NOT NULL
    GROUP BY ALL
)
WINDOW slot AS (PARTITION BY geographic_region, hour_of_day)
QUALIFY route_rank <= 3
