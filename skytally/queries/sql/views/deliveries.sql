SELECT *, if(json_type(try_cast(payload AS JSON)) = 'OBJECT', payload, NULL)::JSON AS message
FROM (
    SELECT 'envelope_messages' AS source_table, * FROM envelope_messages
    UNION ALL BY NAME
    SELECT 'flat_messages' AS source_table, * FROM flat_messages
)
