WITH hourly AS (
    SELECT geographic_region, floor(epoch(time_position) / 3600) AS hour,
           count(DISTINCT icao24) AS aircraft
    FROM airborne_rows
    WHERE time_position IS NOT NULL
    GROUP BY ALL
)
SELECT h.geographic_region, to_timestamp(h.hour * 3600) AS hour_start,
       h.aircraft AS unique_aircraft,
       coalesce(max(p.aircraft) FILTER (p.hour = h.hour - 24), 0) AS previous_day_aircraft,
       coalesce(sum(p.aircraft), 0) / 24 AS trailing_mean,
       trailing_mean > 0 AND h.aircraft > 2 * trailing_mean AS is_surge
FROM hourly AS h
LEFT JOIN hourly AS p
  ON p.geographic_region = h.geographic_region AND p.hour BETWEEN h.hour - 24 AND h.hour - 1
GROUP BY h.geographic_region, h.hour, h.aircraft
