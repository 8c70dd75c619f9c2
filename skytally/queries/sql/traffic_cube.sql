SELECT grouping(origin_country, geographic_region, altitude_zone, hour_of_day)::INT AS totalled,
       origin_country, geographic_region, altitude_zone, hour_of_day, count(*) AS flight_count,
       count(DISTINCT icao24) AS unique_aircraft, avg(velocity) * 3.6 AS avg_speed_kmh
FROM airborne_rows
GROUP BY CUBE (origin_country, geographic_region, altitude_zone, hour_of_day)
HAVING flight_count > 0
