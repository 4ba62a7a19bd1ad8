WITH feed_agency AS (
    SELECT base64url, arg_max(agency_id, entry_no) AS agency_id FROM feed_inventory GROUP BY base64url
),
seen AS (
    SELECT agency_id, start_date, trip_id, current_stop_sequence AS stop_sequence, min(stop_id) AS reported_stop,
        true AS is_seen
    FROM vehicle_positions JOIN feed_agency USING (base64url)
    WHERE trip_id IS NOT NULL AND current_stop_sequence IS NOT NULL
    GROUP BY ALL
),
skipped AS (
    SELECT DISTINCT agency_id, start_date, trip_id, stop_sequence, true AS is_skipped
    FROM trip_updates JOIN feed_agency USING (base64url)
    WHERE feed_timestamp > 0
    QUALIFY stop_schedule_relationship = 1
        AND feed_timestamp = max(feed_timestamp) OVER (PARTITION BY agency_id, start_date, trip_id, stop_sequence)
),
dated_trips AS (SELECT agency_id, strftime(service_date, '%Y%m%d') AS start_date, trip_id FROM scheduled_trips),
planned AS (
    SELECT DISTINCT agency_id, start_date, trip_id, stop_sequence, stop_id AS planned_stop
    FROM dated_trips
    JOIN stop_times USING (agency_id, trip_id)
    SEMI JOIN seen USING (agency_id, start_date, trip_id)
)
SELECT agency_id,
    CASE WHEN regexp_full_match(start_date, '[0-9]{8}') THEN try_strptime(start_date, '%Y%m%d')::DATE END
        AS service_date,
    trip_id, stop_sequence, coalesce(planned_stop, reported_stop) AS stop_id,
    CASE WHEN planned_stop IS NULL THEN 'Added' WHEN is_skipped THEN 'Skipped'
        WHEN is_seen THEN 'Scheduled' ELSE 'Missing' END AS schedule_relationship
FROM planned
FULL JOIN seen USING (agency_id, start_date, trip_id, stop_sequence)
LEFT JOIN skipped USING (agency_id, start_date, trip_id, stop_sequence)
WHERE service_date IS NOT NULL
