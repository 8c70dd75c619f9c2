SELECT * FROM flights_raw
UNION ALL BY NAME
SELECT b.* EXCLUDE (poll_id)
           REPLACE (if(s.poll_mode = 'batch', 'batch', 'streaming') AS ingestion_source)
FROM batch_rows AS b
JOIN api_snapshots AS s USING (poll_id)
