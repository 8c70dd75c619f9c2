SELECT label_column, job_label, console_label, count(*) AS row_count,
       count(*) FILTER (NOT on_ground) AS airborne_count, count(DISTINCT icao24) AS aircraft_count
FROM valid_rows,
     LATERAL (VALUES
         ('speed_category', 'UNKNOWN', 'VERY_FAST', velocity IS NULL),
         ('altitude_zone', 'UNKNOWN', 'VERY_HIGH', baro_altitude IS NULL AND on_ground IS NOT TRUE),
         ('data_quality_flag', 'INVALID_SPEED', 'VALID', velocity < 0)
     ) AS cases (label_column, job_label, console_label, applies)
WHERE applies
GROUP BY ALL
