WITH placed AS (
    SELECT floor(longitude)::INT AS cell_lon, floor(latitude)::INT AS cell_lat, icao24,
           to_timestamp(floor(epoch(time_position) / 900) * 900) AS slot
    FROM airborne_rows
    WHERE time_position IS NOT NULL
), cells AS (
    SELECT cell_lon, cell_lat, count(*) AS flight_count, count(DISTINCT icao24) AS unique_aircraft
    FROM placed
    GROUP BY ALL
), peaks AS (
    SELECT cell_lon, cell_lat, count(DISTINCT icao24) AS peak_aircraft, slot AS peak_start
    FROM placed
    GROUP BY cell_lon, cell_lat, slot
    QUALIFY row_number() OVER (PARTITION BY cell_lon, cell_lat
                               ORDER BY peak_aircraft DESC, slot) = 1
)
SELECT cells.*,
       CASE WHEN flight_count <= 50 THEN 'LOW'
            WHEN flight_count <= 200 THEN 'MEDIUM'
            WHEN flight_count <= 500 THEN 'HIGH'
            ELSE 'VERY_HIGH' END AS congestion_level,
       peak_aircraft, peak_start
FROM cells
JOIN peaks USING (cell_lon, cell_lat)
