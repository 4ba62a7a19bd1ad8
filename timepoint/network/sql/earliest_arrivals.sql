WITH RECURSIVE timed_calls AS (
    SELECT DISTINCT agency_id, trip_id, stop_sequence, stop_id,
        CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
            THEN epoch(arrival_time::INTERVAL)::BIGINT END AS arrival,
        CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
            THEN epoch(departure_time::INTERVAL)::BIGINT END AS departure
    FROM stop_times
),
hops AS (
    SELECT agency_id, trip_id, stop_id AS from_stop, lead(stop_id) OVER trip AS to_stop, departure,
        lead(arrival) OVER trip AS reaches
    FROM timed_calls
    WHERE arrival IS NOT NULL AND departure IS NOT NULL
    WINDOW trip AS (PARTITION BY agency_id, trip_id ORDER BY stop_sequence)
    QUALIFY reaches >= departure
),
hubs AS (
    SELECT agency_id, stop_id AS hub_stop_id
    FROM stop_times
    GROUP BY agency_id, stop_id
    QUALIFY row_number() OVER (PARTITION BY agency_id ORDER BY count(DISTINCT trip_id) DESC, stop_id) = 1
),
dated_hops AS (SELECT DISTINCT hops.*, service_date FROM hops JOIN scheduled_trips USING (agency_id, trip_id)),
reach (agency_id, service_date, from_stop, second) AS (
    SELECT agency_id, service_date, hub_stop_id, 25200::BIGINT FROM scheduled_trips JOIN hubs USING (agency_id)
    UNION
    SELECT agency_id, service_date, to_stop, reaches
    FROM reach JOIN dated_hops USING (agency_id, service_date, from_stop)
    WHERE departure >= second
)
SELECT agency_id, service_date, from_stop AS stop_id, hub_stop_id, min(second) AS arrival_s,
    min(second) - 25200 AS travel_s
FROM reach JOIN hubs USING (agency_id)
GROUP BY 1, 2, 3, 4
