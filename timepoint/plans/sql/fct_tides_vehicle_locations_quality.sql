-- Leaves out: location_ping_id, _row_num, is_valid, first_instance
SELECT (to_timestamp(timestamp + 14400) AT TIME ZONE 'America/New_York')::DATE AS service_date,
    make_timestamp(timestamp * 1000000) AS event_timestamp, trip_id AS trip_id_performed,
    NULL::VARCHAR AS trip_id_scheduled, current_stop_sequence AS trip_stop_sequence,
    NULL::BIGINT AS scheduled_stop_sequence, vehicle_id, NULL::VARCHAR AS device_id,
    NULL::VARCHAR AS pattern_id, stop_id, current_status, latitude, longitude, NULL::VARCHAR AS gps_quality,
    bearing AS heading, speed, odometer, NULL::BIGINT AS schedule_deviation,
    NULL::BIGINT AS headway_deviation, NULL::VARCHAR AS trip_type, NULL::VARCHAR AS schedule_relationship,
    count(*) OVER (PARTITION BY timestamp, vehicle_id) > 1 AS has_dups
FROM vehicle_positions
