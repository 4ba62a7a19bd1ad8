-- Leaves out: p50_delay, p90_delay, p99_delay
SELECT base64url AS feed_base64, route_id, count(*) AS delay_count, min(arrival_delay) AS min_delay,
    max(arrival_delay) AS max_delay
FROM trip_updates
WHERE arrival_delay IS NOT NULL
GROUP BY 1, 2
