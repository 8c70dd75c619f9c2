SELECT message_id, count(*) OVER copies AS delivery_count, received_at AS first_received,
       max(received_at) OVER copies AS last_received,
       if(json_type(message, '$.flights') = 'ARRAY',
          json_array_length(message, '$.flights'), NULL)::BIGINT AS actual_count,
       try_cast(regexp_extract(message ->> '$.metadata.flight_count', '^-?\d+$') AS BIGINT)
           AS declared_count,
       try_cast(regexp_extract(attributes.flight_count, '^-?\d+$') AS BIGINT) AS attribute_count,
       coalesce(actual_count = declared_count AND actual_count = attribute_count, false)
           AS is_consistent
FROM deliveries
WHERE source_table = 'envelope_messages'
WINDOW copies AS (PARTITION BY message_id)
QUALIFY row_number() OVER (copies ORDER BY received_at, delivery_id) = 1
