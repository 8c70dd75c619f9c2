WITH refused AS (
    SELECT source_table, form, id, 'batch' AS loaded_by, fetched_at AS loaded_at
    FROM load_verdicts JOIN api_snapshots ON id = poll_id AND form = 'state'
    WHERE NOT accepted
    UNION ALL
    SELECT source_table, form, id, 'streaming', received_at
    FROM load_verdicts
    JOIN envelope_messages
      ON id = delivery_id AND source_table = 'envelope_messages' AND form = 'flight'
    WHERE NOT accepted
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, delivery_id) = 1
)
SELECT source_table, id AS source_id, (position - if(form = 'flight', 1, 0))::INT AS record_index,
       t.* EXCLUDE (source_table, form, id, position, missing_column, unfit_column)
           REPLACE (loaded_by AS ingestion_source, loaded_at AS ingestion_timestamp)
FROM typed_records AS t JOIN refused USING (source_table, form, id)
WHERE missing_column IS NULL AND unfit_column IS NULL
