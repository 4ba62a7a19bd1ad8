SELECT base64url AS feed_base64, vehicle_id, make_timestamp(timestamp * 1000000) AS event_timestamp, trip_id,
    route_id, latitude, longitude, make_timestamp(min(timestamp) OVER vehicle * 1000000) AS first_seen,
    count(*) OVER vehicle AS update_count
FROM vehicle_positions
WHERE vehicle_id IS NOT NULL AND timestamp > 0
    AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
WINDOW vehicle AS (PARTITION BY base64url, vehicle_id)
QUALIFY row_number() OVER (
    vehicle ORDER BY timestamp DESC, feed_timestamp DESC, trip_id DESC, route_id DESC, latitude DESC,
        longitude DESC
) = 1
