WITH calls AS (
    FROM trip_updates
    WHERE start_date IS NOT NULL AND trip_id IS NOT NULL AND stop_sequence IS NOT NULL AND stop_id IS NOT NULL
        AND feed_timestamp > 0 AND arrival_delay BETWEEN -1800 AND 1800
    QUALIFY row_number() OVER (
        PARTITION BY base64url, start_date, trip_id, stop_sequence
        ORDER BY feed_timestamp DESC, arrival_delay DESC, stop_id DESC
    ) = 1
),
pairs AS (
    SELECT base64url, stop_id AS from_stop_id, lead(stop_id) OVER run AS to_stop_id,
        lead(arrival_delay) OVER run - arrival_delay AS gain
    FROM calls
    WINDOW run AS (PARTITION BY base64url, start_date, trip_id ORDER BY stop_sequence)
)
SELECT base64url AS feed_base64,
    row_number() OVER (PARTITION BY base64url ORDER BY sum(gain) DESC, from_stop_id, to_stop_id) AS place,
    from_stop_id, to_stop_id, count(*) AS traversals, sum(gain)::BIGINT AS total_gain_s,
    avg(gain) AS mean_gain_s
FROM pairs
WHERE gain IS NOT NULL
GROUP BY base64url, from_stop_id, to_stop_id
QUALIFY place <= 10
