SELECT geographic_region, count(*) AS flight_count FROM airborne_rows GROUP BY ALL
