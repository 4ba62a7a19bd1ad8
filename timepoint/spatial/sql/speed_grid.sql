WITH reports AS (
    FROM vehicle_positions
    WHERE vehicle_id IS NOT NULL AND timestamp > 0 AND speed BETWEEN 0 AND 60
        AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
    QUALIFY row_number()
        OVER (PARTITION BY base64url, vehicle_id, timestamp ORDER BY latitude, longitude, speed) = 1
)
SELECT floor(latitude * 200)::BIGINT AS cell_y, floor(longitude * 200)::BIGINT AS cell_x,
    hour(make_timestamp(timestamp * 1000000))::INT AS utc_hour, count(*) AS report_count,
    count(DISTINCT (base64url, vehicle_id)) AS vehicle_count, count(*) FILTER (speed = 0) AS standing_count,
    avg(speed) FILTER (speed > 0) AS avg_speed_mps
FROM reports
GROUP BY ALL
