SELECT icao24, count(*) AS step_count, count(*) FILTER (metres / gap > 1000) AS jump_count,
       max(metres / gap) AS max_speed_ms,
       min(time_position) FILTER (metres / gap > 1000) AS first_jump
FROM track_steps
WHERE among = 'all' AND gap IS NOT NULL
GROUP BY ALL
HAVING jump_count > 0
