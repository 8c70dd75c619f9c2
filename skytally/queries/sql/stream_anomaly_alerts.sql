SELECT icao24, time_position, max(score) AS anomaly_score, count(*) AS alert_rows,
       min(ingestion_timestamp) AS first_ingested
FROM scored_rows
WHERE time_position IS NOT NULL AND score > 3
GROUP BY ALL
