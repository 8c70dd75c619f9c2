SELECT timezone('UTC', time_position)::DATE AS event_date, sum(versions)::BIGINT AS row_count,
       count(*) AS report_count, count(*) FILTER (versions > 1) AS repeated_reports,
       count(*) FILTER (readings > 1) AS conflicting_reports,
       count(*) FILTER (sources > 1) AS cross_source_reports, max(versions) AS max_versions
FROM (
    SELECT time_position, count(*) AS versions, count(DISTINCT ingestion_source) AS sources,
           count(DISTINCT (callsign, velocity, baro_altitude)) AS readings
    FROM flights_raw
    WHERE icao24 IS NOT NULL AND time_position IS NOT NULL
    GROUP BY icao24, time_position
)
GROUP BY ALL
