SELECT poll_id,
       strftime(timezone('UTC', fetched_at), 'batch/flights_%Y%m%d_%H%M%S.json') AS archive_name,
       count(*) AS record_count, count(DISTINCT icao24) AS aircraft_count
FROM typed_records
JOIN api_snapshots ON id = poll_id AND form = 'state'
GROUP BY ALL
