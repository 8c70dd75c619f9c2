SELECT earlier.region AS from_region, geographic_region AS to_region, count(*) AS crossing_count,
       count(DISTINCT icao24) AS unique_aircraft
FROM track_steps
WHERE among = 'all' AND earlier.region <> geographic_region AND gap <= 1800
GROUP BY ALL
