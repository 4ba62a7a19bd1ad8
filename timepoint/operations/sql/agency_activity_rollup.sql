WITH owners AS (
    SELECT base64url, agency_id, system_id
    FROM feed_inventory
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY base64url)
)
SELECT CASE grouping(agency_id, system_id, date)
        WHEN 0 THEN 'day' WHEN 1 THEN 'system' WHEN 3 THEN 'agency' ELSE 'all' END AS level,
    agency_id, system_id, date AS partition_date, count(*) AS total_records,
    count(DISTINCT (agency_id, vehicle_id)) FILTER (vehicle_id IS NOT NULL) AS unique_vehicles,
    count(DISTINCT (agency_id, route_id)) FILTER (route_id IS NOT NULL) AS unique_routes,
    count(DISTINCT (agency_id, start_date, trip_id))
        FILTER (start_date IS NOT NULL AND trip_id IS NOT NULL) AS unique_runs
FROM vehicle_positions JOIN owners USING (base64url)
GROUP BY ROLLUP (agency_id, system_id, date)
