WITH feed_agency AS (
    SELECT base64url, arg_max(agency_id, entry_no) AS agency_id FROM feed_inventory GROUP BY base64url
),
zones AS (FROM agency_zones WHERE agency_timezone IN (SELECT name FROM pg_timezone_names())),
kept AS (
    SELECT *, coalesce(agency_timezone, 'America/New_York') AS zone_name
    FROM vehicle_positions JOIN feed_agency USING (base64url) LEFT JOIN zones USING (agency_id)
    WHERE vehicle_id IS NOT NULL AND timestamp > 0
    QUALIFY row_number() OVER (
        PARTITION BY agency_id, vehicle_id, timestamp
        ORDER BY feed_timestamp, trip_id, stop_id, current_status, latitude, longitude
    ) = 1
)
SELECT agency_id, vehicle_id, make_timestamp(timestamp * 1000000) AS event_timestamp, zone_name AS timezone,
    (to_timestamp(timestamp + 14400) AT TIME ZONE zone_name)::DATE AS service_date,
    (to_timestamp(timestamp - 14400) AT TIME ZONE zone_name)::DATE AS operating_date,
    trip_id AS trip_id_performed, stop_id,
    CASE current_status WHEN 0 THEN 'Incoming at' WHEN 1 THEN 'Stopped at' WHEN 2 THEN 'In transit to' END
        AS current_status,
    latitude, longitude
FROM kept
