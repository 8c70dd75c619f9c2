SELECT icao24, time_position, envelope_received, flat_received,
       CASE WHEN flat_received IS NULL THEN 'ENVELOPE_ONLY'
            WHEN envelope_received IS NULL THEN 'FLAT_ONLY'
            WHEN abs(epoch_us(envelope_received) - epoch_us(flat_received)) <= 60e6 THEN 'MATCHED'
            ELSE 'DELAYED' END AS match_status
FROM (
    SELECT icao24, time_position, min(ingestion_timestamp) AS envelope_received
    FROM envelope_rows
    GROUP BY ALL
)
FULL JOIN (
    SELECT icao24, time_position, min(received_at) AS flat_received FROM flat_rows GROUP BY ALL
) USING (icao24, time_position)
WHERE time_position IS NOT NULL
