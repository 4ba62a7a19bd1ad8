WITH snapshots AS (
    SELECT base64url, vehicle_id, feed_timestamp, max(timestamp) AS reading
    FROM vehicle_positions
    WHERE vehicle_id IS NOT NULL AND timestamp > 0 AND feed_timestamp > 0
    GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY base64url, vehicle_id ORDER BY feed_timestamp)
        - row_number() OVER (PARTITION BY base64url, vehicle_id, reading ORDER BY feed_timestamp) AS spell
    FROM snapshots
)
SELECT base64url AS feed_base64, vehicle_id, make_timestamp(min(feed_timestamp) * 1000000) AS frozen_from,
    make_timestamp(max(feed_timestamp) * 1000000) AS frozen_until,
    make_timestamp(reading * 1000000) AS reading_time, count(*) AS snapshot_count
FROM numbered
GROUP BY base64url, vehicle_id, reading, spell
HAVING count(*) >= 3 AND max(feed_timestamp) - min(feed_timestamp) >= 300
