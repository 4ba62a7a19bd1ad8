WITH reports AS (
    SELECT base64url, vehicle_id, timestamp AS second, list(DISTINCT trip_id) AS trips,
        CASE WHEN min(trip_id) = max(trip_id) THEN min(trip_id) END AS clear_trip
    FROM vehicle_positions
    WHERE vehicle_id IS NOT NULL AND trip_id IS NOT NULL AND timestamp > 0
    GROUP BY 1, 2, 3
),
conflicts AS (
    SELECT *, lag(clear_trip IGNORE NULLS) OVER track AS previous_trip_id,
        lead(clear_trip IGNORE NULLS) OVER track AS next_trip_id,
        CASE WHEN list_contains(trips, previous_trip_id) THEN 'previous'
            WHEN list_contains(trips, next_trip_id) THEN 'next'
            ELSE 'least' END AS resolved_by
    FROM reports
    WINDOW track AS (PARTITION BY base64url, vehicle_id ORDER BY second)
)
SELECT base64url AS feed_base64, vehicle_id, make_timestamp(second * 1000000) AS event_timestamp,
    len(trips) AS candidate_count, previous_trip_id, next_trip_id,
    CASE resolved_by WHEN 'previous' THEN previous_trip_id WHEN 'next' THEN next_trip_id
        ELSE list_min(trips) END AS resolved_trip_id,
    resolved_by
FROM conflicts
WHERE clear_trip IS NULL
