-- A leg's number also goes to the ground points that follow it.
SELECT *,
       count(*) FILTER (opens) OVER (PARTITION BY icao24 ORDER BY time_position) AS leg
FROM (
    SELECT *, NOT on_ground AND coalesce(earlier.on_ground OR gap > 1800, true) AS opens
    FROM track_steps
    WHERE among = 'flagged'
)
