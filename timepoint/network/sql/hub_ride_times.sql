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
best (agency_id, stop_id, label) USING KEY (agency_id, stop_id) AS (
    SELECT agency_id, hub_stop_id, [0, 0]::BIGINT[] FROM hubs
    UNION ALL
    SELECT hops.agency_id, to_stop, min([best.label[1] + reaches - departure, best.label[2] + 1]) AS offer
    FROM best
    JOIN hops ON hops.agency_id = best.agency_id AND from_stop = best.stop_id
    LEFT JOIN recurring.best known ON known.agency_id = hops.agency_id AND known.stop_id = to_stop
    GROUP BY 1, 2
    HAVING coalesce(offer < min(known.label), true)
)
SELECT agency_id, stop_id, hub_stop_id, label[1] AS ride_s, label[2] AS hop_count
FROM best JOIN hubs USING (agency_id)
