WITH pairs (source, feed_url, feed_base64) AS (
    SELECT 'vehicle_positions', feed_url, base64url FROM vehicle_positions
    UNION ALL SELECT 'trip_updates', feed_url, base64url FROM trip_updates
    UNION ALL SELECT 'service_alerts', feed_url, base64url FROM service_alerts
    UNION ALL SELECT 'feed_inventory', url, base64url FROM feed_inventory
),
counted AS (SELECT *, count(*) AS row_count FROM pairs GROUP BY ALL)
SELECT source, feed_url, feed_base64, translate(base64(encode(feed_url)), '+/=', '-_') AS derived_key,
    coalesce(derived_key = feed_base64, false) AS key_matches, row_count
FROM counted
