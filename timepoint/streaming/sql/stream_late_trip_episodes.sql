WITH snapshots AS (
    SELECT base64url, start_date, trip_id, feed_timestamp, max(trip_delay) AS delay
    FROM trip_updates
    WHERE start_date IS NOT NULL AND trip_id IS NOT NULL AND feed_timestamp > 0 AND trip_delay IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *, count(*) FILTER (delay <= 300) OVER run AS episode, lead(feed_timestamp) OVER run AS next_snapshot
    FROM snapshots
    WINDOW run AS (PARTITION BY base64url, start_date, trip_id ORDER BY feed_timestamp)
)
SELECT base64url AS feed_base64, start_date, trip_id,
    make_timestamp(min(feed_timestamp) * 1000000) AS late_from,
    make_timestamp(max(feed_timestamp) * 1000000) AS last_late_at,
    make_timestamp(last(next_snapshot ORDER BY feed_timestamp) * 1000000) AS recovered_at,
    count(*) AS snapshot_count, max(delay) AS peak_delay
FROM numbered
WHERE delay > 300
GROUP BY base64url, start_date, trip_id, episode
