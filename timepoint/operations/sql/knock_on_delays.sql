WITH feed_agency AS (
    SELECT base64url, arg_max(agency_id, entry_no) AS agency_id FROM feed_inventory GROUP BY base64url
),
zones AS (FROM agency_zones WHERE agency_timezone IN (SELECT name FROM pg_timezone_names())),
arrivals AS (
    SELECT agency_id, start_date, trip_id, current_stop_sequence AS stop_sequence, min(timestamp) AS arrival
    FROM vehicle_positions JOIN feed_agency USING (base64url)
    WHERE current_status = 1 AND timestamp > 0
    GROUP BY ALL
),
calls AS (
    SELECT *, strftime(service_date, '%Y%m%d') AS start_date,
        epoch((service_date + TIME '12:00') AT TIME ZONE coalesce(agency_timezone, 'America/New_York'))::BIGINT
            - 43200 AS origin,
        CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
            THEN epoch(arrival_time::INTERVAL)::BIGINT END AS due_s,
        CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
            THEN epoch(departure_time::INTERVAL)::BIGINT END AS leaves_s
    FROM scheduled_trips JOIN stop_times USING (agency_id, trip_id) LEFT JOIN zones USING (agency_id)
    WHERE block_id IS NOT NULL
),
delays AS (
    SELECT *, arrival - origin - due_s AS delay
    FROM calls LEFT JOIN arrivals USING (agency_id, start_date, trip_id, stop_sequence)
),
trips AS (
    SELECT agency_id, service_date, trip_id, block_id, min(leaves_s) AS starts, max(due_s) AS ends,
        first(delay ORDER BY stop_sequence) FILTER (delay IS NOT NULL) AS start_delay_s,
        last(delay ORDER BY stop_sequence) FILTER (delay IS NOT NULL) AS end_delay_s
    FROM delays
    GROUP BY 1, 2, 3, 4
    HAVING starts IS NOT NULL AND ends IS NOT NULL
)
SELECT agency_id, service_date, trip_id, block_id, lag(trip_id) OVER duty AS previous_trip_id,
    lag(end_delay_s) OVER duty AS previous_delay_s, starts - lag(ends) OVER duty AS layover_s, start_delay_s,
    greatest(0, least(start_delay_s, previous_delay_s - layover_s)) AS inherited_s
FROM trips
WINDOW duty AS (PARTITION BY agency_id, service_date, block_id ORDER BY starts, trip_id)
QUALIFY start_delay_s IS NOT NULL AND previous_delay_s IS NOT NULL
