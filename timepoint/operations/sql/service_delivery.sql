WITH feed_agency AS (
    SELECT base64url, arg_max(agency_id, entry_no) AS agency_id FROM feed_inventory GROUP BY base64url
),
located AS (
    SELECT DISTINCT agency_id, trip_id, true AS seen,
        CASE WHEN regexp_full_match(start_date, '[0-9]{8}') THEN try_strptime(start_date, '%Y%m%d')::DATE END
            AS service_date
    FROM vehicle_positions JOIN feed_agency USING (base64url)
    WHERE trip_id IS NOT NULL AND service_date IS NOT NULL
),
predicted AS (
    SELECT agency_id, trip_id, count(*) FILTER (schedule_relationship = 3) AS cancellations,
        CASE WHEN regexp_full_match(start_date, '[0-9]{8}') THEN try_strptime(start_date, '%Y%m%d')::DATE END
            AS service_date
    FROM trip_updates JOIN feed_agency USING (base64url)
    WHERE trip_id IS NOT NULL AND service_date IS NOT NULL
    GROUP BY ALL
)
SELECT agency_id, service_date, trip_id, route_id, route_id IS NOT NULL AS is_scheduled,
    seen IS NOT NULL AS has_positions, cancellations IS NOT NULL AS has_updates,
    CASE WHEN seen THEN 'operated' WHEN cancellations > 0 THEN 'cancelled'
        WHEN cancellations = 0 THEN 'predicted_only' ELSE 'missing' END AS status
FROM (SELECT DISTINCT * FROM scheduled_trips)
FULL JOIN located USING (agency_id, service_date, trip_id)
FULL JOIN predicted USING (agency_id, service_date, trip_id)
