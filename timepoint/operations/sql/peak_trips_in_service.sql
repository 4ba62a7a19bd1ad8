WITH runs AS (
    SELECT base64url, start_date, trip_id, min(timestamp) AS starts, max(timestamp) AS ends
    FROM vehicle_positions
    WHERE start_date IS NOT NULL AND trip_id IS NOT NULL AND timestamp > 0
    GROUP BY ALL
),
at_starts AS (
    SELECT run.*, count(*) AS under_way
    FROM runs run JOIN runs other USING (base64url, start_date)
    WHERE run.starts BETWEEN other.starts AND other.ends
    GROUP BY ALL
)
SELECT base64url AS feed_base64, start_date, count(*) AS run_count,
    sum(ends - starts)::BIGINT AS service_seconds, max(under_way) AS peak_runs,
    make_timestamp(first(starts ORDER BY under_way DESC, starts) * 1000000) AS peak_at
FROM at_starts
GROUP BY 1, 2
