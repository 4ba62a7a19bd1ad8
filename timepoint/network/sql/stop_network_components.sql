WITH RECURSIVE links AS (
    SELECT DISTINCT agency_id, one.stop_id AS via, other.stop_id AS reached
    FROM stop_times one JOIN stop_times other USING (agency_id, trip_id)
),
reach (agency_id, stop_id, via) AS (
    SELECT agency_id, stop_id, stop_id FROM stop_times
    UNION
    SELECT agency_id, stop_id, reached FROM reach JOIN links USING (agency_id, via)
),
labelled AS (
    SELECT agency_id, stop_id, min(via) AS component_id,
        count(*) AS component_stops
    FROM reach
    GROUP BY 1, 2
)
SELECT *, dense_rank() OVER (PARTITION BY agency_id ORDER BY component_stops DESC, component_id) = 1 AS is_main
FROM labelled
