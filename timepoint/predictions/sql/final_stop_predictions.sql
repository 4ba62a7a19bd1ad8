SELECT base64url AS feed_base64, start_date, trip_id, stop_sequence, stop_id,
    make_timestamp(feed_timestamp * 1000000) AS predicted_at,
    make_timestamp(arrival_time * 1000000) AS arrival_time, arrival_delay,
    make_timestamp(departure_time * 1000000) AS departure_time, departure_delay, stop_schedule_relationship,
    count(DISTINCT feed_timestamp) OVER one_stop AS snapshot_count
FROM trip_updates
WHERE start_date IS NOT NULL AND trip_id IS NOT NULL AND stop_sequence IS NOT NULL AND feed_timestamp > 0
WINDOW one_stop AS (PARTITION BY base64url, start_date, trip_id, stop_sequence)
QUALIFY row_number() OVER (
    one_stop ORDER BY feed_timestamp DESC, arrival_time DESC, arrival_delay DESC, departure_time DESC,
        departure_delay DESC, stop_schedule_relationship DESC, stop_id DESC
) = 1
