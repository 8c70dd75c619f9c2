SELECT delivery_id, message_id, received_at AS execution_timestamp,
       'stream_subscriber' AS job_name, if(accepted, records, 0) AS record_count,
       if(accepted, 'SUCCESS', 'FAILED') AS status,
       if(message IS NULL, 'BAD_JSON', fault) AS error_message,
       if(accepted, NULL, payload) AS rejected_payload
FROM deliveries AS d
LEFT JOIN load_verdicts AS v
  ON v.source_table = d.source_table AND id = delivery_id AND form = 'flight'
WHERE d.source_table = 'envelope_messages' AND (message IS NULL OR records > 0)
