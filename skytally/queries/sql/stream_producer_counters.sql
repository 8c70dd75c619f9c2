SELECT run_id, count(*) AS api_calls, count(*) FILTER (NOT answered) AS errors,
       count(*) FILTER (len(states) > 0) AS messages_published,
       sum(len([s FOR s IN states IF json_array_length(s) >= 17]))::BIGINT AS flights_published,
       sum(len(states))::BIGINT - flights_published AS states_skipped,
       max(fetched_at) FILTER (len(states) > 0) AS last_publish
FROM polls
GROUP BY run_id
