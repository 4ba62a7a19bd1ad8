-- Leaves out: location_ping_id, trip_id_performed, latitude, longitude
SELECT DISTINCT make_timestamp(timestamp * 1000000) AS event_timestamp, vehicle_id,
    (to_timestamp(timestamp + 14400) AT TIME ZONE 'America/New_York')::DATE AS service_date
FROM vehicle_positions
