WITH updates AS (
    SELECT *, count(*) FILTER (schedule_relationship = 3)
        OVER (PARTITION BY base64url, route_id, start_date, trip_id) > 0 AS is_cancelled
    FROM trip_updates
    WHERE route_id IS NOT NULL AND start_date IS NOT NULL AND trip_id IS NOT NULL AND feed_timestamp > 0
    QUALIFY feed_timestamp
        = max(feed_timestamp) OVER (PARTITION BY base64url, route_id, start_date, trip_id, stop_sequence)
),
calls AS (
    SELECT base64url, route_id, start_date, trip_id, is_cancelled,
        stop_sequence IS NOT NULL AND NOT is_cancelled AS counts,
        count(*) FILTER (stop_schedule_relationship = 1) > 0 AS is_skipped,
        CASE WHEN NOT is_skipped THEN coalesce(max(arrival_delay), max(departure_delay)) END AS delay
    FROM updates
    GROUP BY base64url, route_id, start_date, trip_id, is_cancelled, stop_sequence
)
SELECT base64url AS feed_base64, route_id, start_date, count(DISTINCT trip_id) AS trip_count,
    count(DISTINCT trip_id) FILTER (is_cancelled) AS cancelled_trips,
    count(*) FILTER (counts AND is_skipped) AS skipped_calls,
    count(*) FILTER (counts AND delay < -60) AS early_calls,
    count(*) FILTER (counts AND delay BETWEEN -60 AND 300) AS on_time_calls,
    count(*) FILTER (counts AND delay > 300) AS late_calls,
    on_time_calls / nullif(early_calls + on_time_calls + late_calls, 0) AS on_time_share
FROM calls
GROUP BY 1, 2, 3
