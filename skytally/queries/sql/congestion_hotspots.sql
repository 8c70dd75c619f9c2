WITH RECURSIVE placed AS (
    SELECT floor(4 * if(longitude = 180, -180, longitude))::INT AS x,
           floor(4 * latitude)::INT AS y, icao24
    FROM airborne_rows
), busy AS (
    SELECT x, y, count(*) AS reports
    FROM placed
    GROUP BY x, y
    QUALIFY reports > avg(count(*)) OVER ()
), touching AS (
    SELECT a.x, a.y, b.x AS next_x, b.y AS next_y
    FROM busy AS a
    JOIN busy AS b ON b.y BETWEEN a.y - 1 AND a.y + 1 AND abs(a.x - b.x) IN (0, 1, 1439)
), reached AS (
    SELECT x, y, [x, y] AS origin FROM busy
    UNION
    SELECT next_x, next_y, origin
    FROM reached
    JOIN touching USING (x, y)
    WHERE origin < [next_x, next_y]
)
SELECT hotspot[1] AS cell_x, hotspot[2] AS cell_y, count(DISTINCT [x, y]) AS cell_count,
       count(*) AS flight_count, count(DISTINCT icao24) AS unique_aircraft,
       max(reports) AS peak_cell_flights
FROM (SELECT x, y, min(origin) AS hotspot FROM reached GROUP BY ALL)
JOIN busy USING (x, y)
JOIN placed USING (x, y)
GROUP BY hotspot
