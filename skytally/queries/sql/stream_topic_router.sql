SELECT d.source_table, delivery_id, message_format,
       CASE WHEN accepted THEN 'LOADED'
            WHEN message_format = 'ENVELOPE' AND records IS NULL THEN 'EMPTY'
            ELSE 'REJECTED' END AS outcome,
       if(accepted, records, 0) AS rows_loaded
FROM (
    SELECT *,
           CASE WHEN json_exists(message, '$.flights') THEN 'ENVELOPE'
                WHEN json_exists(message, '$.icao24') THEN 'FLAT'
                ELSE 'UNKNOWN' END AS message_format
    FROM deliveries
) AS d
LEFT JOIN load_verdicts AS v
  ON v.source_table = d.source_table AND id = delivery_id
 AND form = CASE message_format WHEN 'ENVELOPE' THEN 'flight' WHEN 'FLAT' THEN 'stamped' END
