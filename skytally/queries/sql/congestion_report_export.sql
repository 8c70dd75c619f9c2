SELECT report,
       row_number() OVER (
           PARTITION BY report
           ORDER BY if(report = 'hourly_traffic', lpad(first_key, 2, '0'),
                       if(top IS NULL, first_key, '')),
                    count(*) DESC, first_key, second_key
       )::INT AS row_position,
       first_key, second_key, count(*) AS flight_count,
       round(avg(velocity) * 3.6, 1) AS avg_speed_kmh
FROM refreshed_rows,
     LATERAL (VALUES
         ('top_countries', origin_country, NULL, true, 10),
         ('hourly_traffic', hour_of_day::VARCHAR, NULL, hour_of_day IS NOT NULL, NULL),
         ('region_altitude_traffic', geographic_region, altitude_zone, true, NULL),
         ('route_congestion', origin_country, geographic_region, true, 20),
         ('speed_distribution', altitude_zone, speed_category, velocity IS NOT NULL, NULL)
     ) AS reports (report, first_key, second_key, counts, top)
WHERE counts AND NOT on_ground AND data_quality_flag = 'VALID'
GROUP BY report, first_key, second_key, top
QUALIFY top IS NULL OR row_position <= top
