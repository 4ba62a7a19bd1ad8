WITH feed_agency AS (
    SELECT base64url, arg_max(agency_id, entry_no) AS agency_id FROM feed_inventory GROUP BY base64url
),
reports AS (
    SELECT DISTINCT agency_id, start_date, trip_id, vehicle_id, timestamp AS second
    FROM vehicle_positions JOIN feed_agency USING (base64url)
    WHERE start_date IS NOT NULL AND trip_id IS NOT NULL AND vehicle_id IS NOT NULL AND timestamp > 0
),
delays AS (FROM trip_updates JOIN feed_agency USING (base64url) WHERE trip_delay IS NOT NULL AND feed_timestamp > 0)
SELECT r.agency_id, r.start_date, r.trip_id, r.vehicle_id, make_timestamp(second * 1000000) AS event_timestamp,
    make_timestamp(max(feed_timestamp) * 1000000) AS delay_published_at,
    last(trip_delay ORDER BY feed_timestamp, trip_delay) AS trip_delay
FROM reports r
LEFT JOIN delays d ON d.agency_id = r.agency_id AND d.start_date = r.start_date AND d.trip_id = r.trip_id
    AND feed_timestamp BETWEEN second - 600 AND second
GROUP BY r.agency_id, r.start_date, r.trip_id, r.vehicle_id, second
