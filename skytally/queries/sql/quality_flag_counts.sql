SELECT timezone('UTC', ingestion_timestamp)::DATE AS ingestion_date, ingestion_source,
       CASE WHEN NOT named THEN 'INVALID'
            WHEN coalesce(longitude, latitude) IS NULL THEN 'NO_POSITION'
            ELSE if(velocity < 0, 'INVALID_SPEED', 'VALID') END AS data_quality_flag,
       count(*) AS row_count, count(*) FILTER (kept) AS kept_count,
       count(*) FILTER (kept AND NOT on_ground AND coalesce(velocity >= 0, true)) AS analysed_count
FROM (
    SELECT *, icao24 || origin_country IS NOT NULL AS named,
           named AND abs(longitude) <= 180 AND abs(latitude) <= 90 AS kept
    FROM flights_raw
)
GROUP BY ALL
