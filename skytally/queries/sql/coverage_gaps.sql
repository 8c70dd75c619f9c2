SELECT floor(earlier.lon)::INT AS cell_lon, floor(earlier.lat)::INT AS cell_lat,
       count(*) AS step_count, count(*) FILTER (gap > 120) AS gap_count,
       sum(if(gap > 120, gap, 0)) / sum(gap) AS silent_share, max(gap) AS longest_gap_seconds
FROM track_steps
WHERE among = 'flagged' AND NOT (earlier.on_ground OR on_ground) AND gap <= 1800
GROUP BY ALL
HAVING longest_gap_seconds > 120
