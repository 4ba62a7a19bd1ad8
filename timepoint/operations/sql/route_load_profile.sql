WITH loads AS (
    SELECT base64url, route_id, direction_id, stop_id, start_date, trip_id, max(occupancy_percentage) AS fill
    FROM vehicle_positions
    WHERE start_date IS NOT NULL AND trip_id IS NOT NULL AND route_id IS NOT NULL AND direction_id IS NOT NULL
        AND stop_id IS NOT NULL AND occupancy_percentage >= 0
    GROUP BY ALL
)
SELECT base64url AS feed_base64, route_id, direction_id, stop_id, count(*) AS run_count, avg(fill) AS mean_load,
    max(fill) AS max_load, count(*) FILTER (fill >= 90) AS crowded_runs,
    row_number() OVER (PARTITION BY base64url, route_id, direction_id ORDER BY avg(fill) DESC, stop_id) = 1
        AS is_peak
FROM loads
GROUP BY 1, 2, 3, 4
