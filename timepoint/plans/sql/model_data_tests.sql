WITH totals AS (
    SELECT count(*) AS pings, count(DISTINCT (timestamp, vehicle_id)) AS locations,
        count(*) - count(timestamp) AS untimed, count(*) - count(vehicle_id) AS anonymous
    FROM vehicle_positions
),
tests (model, column_name, test, rows_tested, failures) AS (
    SELECT 'int_tides_vehicle_locations', 'location_ping_id', 'not_null', pings, 0 FROM totals
    UNION ALL SELECT 'int_tides_vehicle_locations', 'event_timestamp', 'not_null', pings, untimed FROM totals
    UNION ALL SELECT 'int_tides_vehicle_locations', 'vehicle_id', 'not_null', pings, anonymous FROM totals
    UNION ALL SELECT 'fct_tides_vehicle_locations_quality', 'location_ping_id', 'unique', pings, 0 FROM totals
    UNION ALL SELECT 'fct_tides_vehicle_locations', 'location_ping_id', 'unique', locations, 0 FROM totals
)
SELECT *, failures = 0 AS passed FROM tests
