-- Leaves out: predicted_load
SELECT base64url AS feed_base64, start_date, trip_id, current_stop_sequence AS stop_sequence,
    lag(max(occupancy_percentage))
        OVER (PARTITION BY base64url, start_date, trip_id ORDER BY current_stop_sequence) AS previous_load,
    max(occupancy_percentage) AS actual_load
FROM vehicle_positions
WHERE start_date IS NOT NULL AND trip_id IS NOT NULL AND current_stop_sequence IS NOT NULL AND timestamp > 0
    AND occupancy_percentage >= 0
GROUP BY 1, 2, 3, 4
QUALIFY previous_load IS NOT NULL AND min(timestamp) >= epoch(DATE '2026-03-11')
