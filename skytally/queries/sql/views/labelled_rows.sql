SELECT v.*,
       CASE WHEN velocity < 50 THEN 'SLOW'
            WHEN velocity < 200 THEN 'NORMAL'
            WHEN velocity < 350 THEN 'FAST'
            WHEN velocity >= 350 THEN 'VERY_FAST'
            ELSE 'UNKNOWN' END AS speed_category,
       CASE WHEN on_ground THEN 'GROUND'
            WHEN baro_altitude < 3000 THEN 'LOW'
            WHEN baro_altitude < 9000 THEN 'MEDIUM'
            WHEN baro_altitude < 12000 THEN 'HIGH'
            WHEN baro_altitude >= 12000 THEN 'VERY_HIGH'
            ELSE 'UNKNOWN' END AS altitude_zone,
       (SELECT arg_min(region, precedence)
        FROM region_boxes
        WHERE v.longitude BETWEEN west AND east
          AND v.latitude BETWEEN south AND north) AS geographic_region,
       hour(timezone('UTC', time_position)) AS hour_of_day,
       dayofweek(timezone('UTC', time_position)) + 1 AS day_of_week,
       if(velocity < 0, 'INVALID_SPEED', 'VALID') AS data_quality_flag
FROM valid_rows AS v
