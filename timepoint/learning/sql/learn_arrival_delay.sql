-- Leaves out: predicted_delay
SELECT base64url AS feed_base64, start_date, trip_id, stop_sequence,
    first(arrival_delay ORDER BY feed_timestamp, arrival_delay DESC) AS first_delay,
    last(arrival_delay ORDER BY feed_timestamp, arrival_delay) AS final_delay
FROM trip_updates
WHERE start_date IS NOT NULL AND trip_id IS NOT NULL AND stop_sequence IS NOT NULL AND feed_timestamp > 0
    AND arrival_delay BETWEEN -1800 AND 1800
GROUP BY ALL
HAVING min(feed_timestamp) >= epoch(DATE '2026-03-11') AND count(DISTINCT feed_timestamp) > 1
