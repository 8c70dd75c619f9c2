SELECT poll_id, NULL::INT AS state_index,
       if(http_status = 200, 'BAD_JSON', 'FETCH_FAILED') AS reason, NULL::VARCHAR AS column_name
FROM polls
WHERE NOT answered
UNION ALL
SELECT poll_id, position::INT, if(json_type(state) = 'ARRAY', 'SHORT_STATE', 'NULL_STATE'), NULL
FROM poll_states
WHERE usable IS NOT TRUE
UNION ALL
SELECT id, position::INT, if(missing_column IS NULL, 'UNFIT_VALUE', 'MISSING_REQUIRED'),
       coalesce(missing_column, unfit_column) AS faulty
FROM typed_records
WHERE form = 'state' AND faulty IS NOT NULL
