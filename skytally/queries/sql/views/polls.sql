SELECT *,
       coalesce(http_status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT', false)
           AS answered,
       coalesce(json_extract(if(answered, body, NULL), '$.states[*]'), []) AS states
FROM api_snapshots
