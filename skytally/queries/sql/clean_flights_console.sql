SELECT * REPLACE (
           replace(speed_category, 'UNKNOWN', 'VERY_FAST') AS speed_category,
           replace(altitude_zone, 'UNKNOWN', 'VERY_HIGH') AS altitude_zone,
           'VALID' AS data_quality_flag
       )
FROM labelled_rows
