-- Any one ping of an instant and vehicle may survive.
-- Leaves out: location_ping_id, trip_id_performed, trip_stop_sequence, stop_id, current_status
-- Leaves out: latitude, longitude, heading, speed, odometer
SELECT DISTINCT (to_timestamp(timestamp + 14400) AT TIME ZONE 'America/New_York')::DATE AS service_date,
    make_timestamp(timestamp * 1000000) AS event_timestamp, NULL::VARCHAR AS trip_id_scheduled,
    NULL::BIGINT AS scheduled_stop_sequence, vehicle_id, NULL::VARCHAR AS device_id,
    NULL::VARCHAR AS pattern_id, NULL::VARCHAR AS gps_quality, NULL::BIGINT AS schedule_deviation,
    NULL::BIGINT AS headway_deviation, NULL::VARCHAR AS trip_type, NULL::VARCHAR AS schedule_relationship
FROM vehicle_positions
