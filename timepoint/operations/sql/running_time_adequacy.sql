WITH feed_agency AS (
    SELECT base64url, arg_max(agency_id, entry_no) AS agency_id FROM feed_inventory GROUP BY base64url
),
calls AS (
    SELECT agency_id, service_date, t.trip_id, t.route_id, t.direction_id, stop_sequence,
        CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
            THEN epoch(arrival_time::INTERVAL)::BIGINT END AS due_s,
        min(timestamp) AS arrival
    FROM vehicle_positions
    JOIN feed_agency USING (base64url)
    JOIN scheduled_trips t USING (agency_id, trip_id)
    JOIN stop_times USING (agency_id, trip_id)
    WHERE current_status = 1 AND timestamp > 0 AND due_s IS NOT NULL
        AND start_date = strftime(service_date, '%Y%m%d') AND current_stop_sequence = stop_sequence
    GROUP BY ALL
),
trips AS (
    SELECT agency_id, route_id, direction_id, first(due_s ORDER BY stop_sequence) // 3600 AS timetable_hour,
        last(arrival - due_s ORDER BY stop_sequence) - first(arrival - due_s ORDER BY stop_sequence) AS overrun
    FROM calls
    GROUP BY agency_id, route_id, direction_id, service_date, trip_id
    HAVING count(*) > 1
)
SELECT agency_id, route_id, direction_id, timetable_hour, count(*) AS trip_count,
    count(*) FILTER (overrun <= 0) AS trips_within_time,
    list(overrun ORDER BY overrun)[(50 * count(*) + 99) // 100] AS median_overrun_s,
    list(overrun ORDER BY overrun)[(85 * count(*) + 99) // 100] AS p85_overrun_s
FROM trips
GROUP BY 1, 2, 3, 4
