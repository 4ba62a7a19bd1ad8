WITH feed_rows AS (
    SELECT 'vehicle_positions' AS feed_type, date, base64url, feed_url, feed_timestamp, entity_id
    FROM vehicle_positions
    UNION ALL SELECT 'trip_updates', date, base64url, feed_url, feed_timestamp, entity_id FROM trip_updates
    UNION ALL SELECT 'service_alerts', date, base64url, feed_url, feed_timestamp, entity_id FROM service_alerts
),
gaps AS (
    SELECT feed_type, base64url, feed_timestamp,
        feed_timestamp
            - lag(feed_timestamp) OVER (PARTITION BY feed_type, base64url ORDER BY feed_timestamp) AS gap_s
    FROM feed_rows
    WHERE feed_timestamp > 0
    GROUP BY 1, 2, 3
),
usual AS (
    SELECT feed_type, base64url, list(gap_s ORDER BY gap_s NULLS LAST)[(count(gap_s) + 1) // 2] AS usual_gap_s
    FROM gaps
    GROUP BY 1, 2
)
SELECT feed_type, base64url AS feed_base64, make_timestamp((feed_timestamp - gap_s) * 1000000) AS silent_from,
    make_timestamp(feed_timestamp * 1000000) AS silent_until, gap_s, usual_gap_s
FROM gaps JOIN usual USING (feed_type, base64url)
WHERE gap_s > 5 * usual_gap_s
