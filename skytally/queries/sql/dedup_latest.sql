SELECT * EXCLUDE (speed_category, altitude_zone, geographic_region, hour_of_day, day_of_week,
                  data_quality_flag)
FROM latest_rows
