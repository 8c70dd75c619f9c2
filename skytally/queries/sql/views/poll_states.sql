SELECT *, json_array_length(state) >= 17 AS usable
FROM (
    SELECT poll_id, unnest(states) AS state, generate_subscripts(states, 1) - 1 AS position
    FROM polls
)
