SELECT label_column, stored_label, current_label, count(*) AS row_count
FROM refreshed_rows,
     LATERAL (VALUES
         ('speed_category', speed_category, coalesce(
             ['SLOW', 'NORMAL', 'FAST', 'VERY_FAST']
             [1 + (velocity >= 50)::INT + (velocity >= 200)::INT + (velocity >= 350)::INT],
             'UNKNOWN')),
         ('altitude_zone', altitude_zone, if(on_ground, 'GROUND', coalesce(
             ['LOW', 'MEDIUM', 'HIGH', 'VERY_HIGH']
             [1 + (baro_altitude >= 3000)::INT + (baro_altitude >= 9000)::INT
                + (baro_altitude >= 12000)::INT],
             'UNKNOWN'))),
         ('data_quality_flag', data_quality_flag, if(velocity < 0, 'INVALID_SPEED', 'VALID'))
     ) AS labels (label_column, stored_label, current_label)
WHERE stored_label <> current_label
GROUP BY ALL
