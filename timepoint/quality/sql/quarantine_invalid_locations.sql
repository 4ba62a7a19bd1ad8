WITH judged AS (
    SELECT *, [
        {'rule': 'no_timestamp', 'holds': timestamp IS NOT NULL},
        {'rule': 'no_vehicle', 'holds': vehicle_id IS NOT NULL},
        {'rule': 'latitude', 'holds': latitude BETWEEN -90 AND 90},
        {'rule': 'longitude', 'holds': longitude BETWEEN -180 AND 180},
        {'rule': 'heading', 'holds': bearing BETWEEN 0 AND 360},
        {'rule': 'speed', 'holds': speed >= 0 AND NOT isnan(speed)},
        {'rule': 'odometer', 'holds': odometer >= 0 AND NOT isnan(odometer)},
        {'rule': 'stop_sequence', 'holds': current_stop_sequence >= 1},
        {'rule': 'status', 'holds': current_status IN (0, 1, 2)}
    ] AS outcomes
    FROM vehicle_positions
)
SELECT date AS partition_date, base64url AS feed_base64,
    make_timestamp(feed_timestamp * 1000000) AS feed_timestamp, entity_id, vehicle_id,
    make_timestamp(timestamp * 1000000) AS event_timestamp,
    array_to_string([o.rule FOR o IN outcomes IF NOT o.holds], ',') AS reasons
FROM judged
WHERE reasons <> ''
