SELECT *
FROM raw_rows
WHERE icao24 IS NOT NULL AND origin_country IS NOT NULL
  AND abs(longitude) <= 180 AND abs(latitude) <= 90
