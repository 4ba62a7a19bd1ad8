WITH feed_agency AS (
    SELECT base64url, arg_max(agency_id, entry_no) AS agency_id FROM feed_inventory GROUP BY base64url
),
feed_rows AS (
    SELECT true AS is_position, base64url, date, trip_id, route_id, stop_id, schedule_relationship
    FROM vehicle_positions
    UNION ALL SELECT false, base64url, date, trip_id, route_id, stop_id, schedule_relationship FROM trip_updates
),
owned AS (FROM feed_rows JOIN feed_agency USING (base64url)),
mentions AS (
    SELECT agency_id, 'trip' AS kind, trip_id AS unknown_id, is_position, date
    FROM owned ANTI JOIN scheduled_trips USING (agency_id, trip_id)
    WHERE schedule_relationship IS DISTINCT FROM 1
    UNION ALL
    SELECT agency_id, 'route', route_id, is_position, date
    FROM owned ANTI JOIN scheduled_trips USING (agency_id, route_id)
    UNION ALL
    SELECT agency_id, 'stop', stop_id, is_position, date FROM owned ANTI JOIN stops USING (agency_id, stop_id)
)
SELECT agency_id, kind, unknown_id, count(*) FILTER (is_position) AS position_rows,
    count(*) FILTER (NOT is_position) AS update_rows, min(date) AS first_date, max(date) AS last_date
FROM mentions
WHERE unknown_id IS NOT NULL
GROUP BY ALL
