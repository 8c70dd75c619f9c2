SELECT *
FROM airborne_rows
WHERE velocity + baro_altitude + vertical_rate IS NOT NULL
