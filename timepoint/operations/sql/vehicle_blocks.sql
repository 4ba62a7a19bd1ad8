WITH trips AS (
    SELECT base64url, vehicle_id, start_date, trip_id, min(timestamp) AS starts, max(timestamp) AS ends
    FROM vehicle_positions
    WHERE start_date IS NOT NULL AND trip_id IS NOT NULL AND vehicle_id IS NOT NULL AND timestamp > 0
    GROUP BY ALL
),
layovers AS (
    SELECT *, row_number() OVER duty AS place,
        starts - max(ends) OVER (duty ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS layover_s
    FROM trips
    WINDOW duty AS (PARTITION BY base64url, vehicle_id ORDER BY starts, start_date, trip_id)
),
blocks AS (
    SELECT *, count(*) FILTER (layover_s IS NULL OR layover_s > 1200)
        OVER (PARTITION BY base64url, vehicle_id ORDER BY place) AS block_no
    FROM layovers
)
SELECT base64url AS feed_base64, vehicle_id, start_date, trip_id,
    make_timestamp(starts * 1000000) AS trip_start, make_timestamp(ends * 1000000) AS trip_end, layover_s, block_no,
    row_number() OVER (PARTITION BY base64url, vehicle_id, block_no ORDER BY place) AS trip_no
FROM blocks
