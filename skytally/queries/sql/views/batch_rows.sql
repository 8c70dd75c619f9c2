SELECT poll_id,
       a.* EXCLUDE (source_table, form, id, position)
           REPLACE ('batch' AS ingestion_source, fetched_at AS ingestion_timestamp)
FROM accepted_records AS a
JOIN api_snapshots ON id = poll_id AND form = 'state'
