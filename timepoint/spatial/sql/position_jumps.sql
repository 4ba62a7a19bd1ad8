WITH points AS (
    SELECT base64url, vehicle_id, timestamp AS second, latitude, longitude
    FROM vehicle_positions
    WHERE vehicle_id IS NOT NULL AND timestamp > 0
        AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
    QUALIFY row_number() OVER (PARTITION BY base64url, vehicle_id, timestamp ORDER BY latitude, longitude) = 1
),
legs AS (
    SELECT *, second - lag(second) OVER track AS seconds,
        2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(latitude - lag(latitude) OVER track) / 2), 2)
            + cos(radians(latitude)) * cos(radians(lag(latitude) OVER track))
            * pow(sin(radians(longitude - lag(longitude) OVER track) / 2), 2)
        ))) AS metres
    FROM points
    WINDOW track AS (PARTITION BY base64url, vehicle_id ORDER BY second)
)
SELECT base64url AS feed_base64, vehicle_id, make_timestamp(second * 1000000) AS event_timestamp,
    make_timestamp((second - seconds) * 1000000) AS previous_timestamp, metres AS distance_m,
    metres / seconds AS implied_speed_mps,
    coalesce(lead(metres / seconds) OVER (PARTITION BY base64url, vehicle_id ORDER BY second) > 60, false)
        AS is_spike
FROM legs
QUALIFY implied_speed_mps > 60
