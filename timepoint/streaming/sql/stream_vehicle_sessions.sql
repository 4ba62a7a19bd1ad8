WITH gaps AS (
    SELECT base64url, vehicle_id, trip_id, timestamp AS second,
        timestamp - lag(timestamp) OVER (PARTITION BY base64url, vehicle_id ORDER BY timestamp) AS gap
    FROM vehicle_positions
    WHERE vehicle_id IS NOT NULL AND timestamp > 0
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY base64url, vehicle_id ORDER BY second) AS breaks
    FROM gaps
)
SELECT base64url AS feed_base64, vehicle_id, make_timestamp(min(second) * 1000000) AS session_start,
    make_timestamp(max(second) * 1000000) AS session_end, count(DISTINCT second) AS report_count,
    count(DISTINCT trip_id) AS trip_count
FROM numbered
GROUP BY base64url, vehicle_id, breaks
