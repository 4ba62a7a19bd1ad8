WITH headways AS (
    SELECT base64url, route_id, direction_id, min(timestamp) - lag(min(timestamp))
        OVER (PARTITION BY base64url, start_date, route_id, direction_id, stop_id ORDER BY min(timestamp)) AS gap
    FROM vehicle_positions
    WHERE current_status = 1 AND timestamp > 0 AND start_date IS NOT NULL AND trip_id IS NOT NULL
        AND route_id IS NOT NULL AND direction_id IS NOT NULL AND stop_id IS NOT NULL
    GROUP BY base64url, start_date, route_id, direction_id, stop_id, trip_id
)
SELECT base64url AS feed_base64, route_id, direction_id, count(*) AS headway_count, avg(gap) AS mean_headway_s,
    count(*) FILTER (gap < 120) AS bunched_count, sum(gap * gap) / nullif(2 * sum(gap), 0) AS expected_wait_s
FROM headways
WHERE gap <= 3600
GROUP BY ALL
