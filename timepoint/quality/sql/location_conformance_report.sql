WITH outcomes AS (
    SELECT base64url, unnest([
        {'rule': 'no_timestamp', 'holds': timestamp IS NOT NULL},
        {'rule': 'no_vehicle', 'holds': vehicle_id IS NOT NULL},
        {'rule': 'latitude', 'holds': latitude BETWEEN -90 AND 90},
        {'rule': 'longitude', 'holds': longitude BETWEEN -180 AND 180},
        {'rule': 'heading', 'holds': bearing BETWEEN 0 AND 360},
        {'rule': 'speed', 'holds': speed >= 0 AND NOT isnan(speed)},
        {'rule': 'odometer', 'holds': odometer >= 0 AND NOT isnan(odometer)},
        {'rule': 'stop_sequence', 'holds': current_stop_sequence >= 1},
        {'rule': 'status', 'holds': current_status IN (0, 1, 2)}
    ], recursive := true)
    FROM vehicle_positions
)
SELECT base64url AS feed_base64, rule, count(holds) AS rows_checked, count(*) FILTER (NOT holds) AS rows_failed,
    rows_failed / nullif(rows_checked, 0) AS failure_rate
FROM outcomes
GROUP BY 1, 2
