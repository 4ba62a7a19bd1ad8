-- Leaves out: _uuid
SELECT date AS partition_date, base64url AS feed_base64, feed_url,
    make_timestamp(feed_timestamp * 1000000) AS feed_timestamp, entity_id, trip_id, route_id, direction_id,
    start_time, start_date, schedule_relationship, vehicle_id, vehicle_label, license_plate, latitude,
    longitude, bearing, odometer, speed, current_stop_sequence, stop_id, current_status,
    make_timestamp(timestamp * 1000000) AS vehicle_timestamp, congestion_level, occupancy_status,
    occupancy_percentage
FROM vehicle_positions
