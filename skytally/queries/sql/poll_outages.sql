-- A streak's polls, and the poll that ends it, have the same number of answers before them.
SELECT run_id, first(poll_id ORDER BY fetched_at, poll_id) AS first_poll_id,
       min(fetched_at) AS started_at, max(fetched_at) FILTER (NOT answered) AS last_failed_at,
       count(*) FILTER (NOT answered) AS failed_polls,
       max(fetched_at) FILTER (answered) AS recovered_at,
       failed_polls >= 5 AS reached_stop_limit, failed_polls >= 10 AS reached_pause_limit
FROM (
    SELECT *,
           count(*) FILTER (answered) OVER (PARTITION BY run_id ORDER BY fetched_at, poll_id)
               - answered::INT AS answers_before
    FROM polls
)
GROUP BY run_id, answers_before
HAVING failed_polls > 0
