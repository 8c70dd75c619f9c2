SELECT icao24, time_position, velocity, baro_altitude, vertical_rate,
       coalesce((velocity - avg(velocity) OVER ())
                / nullif(stddev_samp(velocity) OVER (), 0), 0) AS velocity_z,
       coalesce((baro_altitude - avg(baro_altitude) OVER ())
                / nullif(stddev_samp(baro_altitude) OVER (), 0), 0) AS baro_altitude_z,
       coalesce((vertical_rate - avg(vertical_rate) OVER ())
                / nullif(stddev_samp(vertical_rate) OVER (), 0), 0) AS vertical_rate_z
FROM feature_rows
