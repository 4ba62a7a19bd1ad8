WITH trips AS (
    SELECT agency_id, trip_id, string_agg(stop_id, '>' ORDER BY stop_sequence) AS stop_path,
        count(*) AS stop_count
    FROM (SELECT DISTINCT * FROM stop_times)
    GROUP BY 1, 2
),
counted AS (SELECT *, count(*) OVER (PARTITION BY agency_id, stop_path) AS pattern_trips FROM trips)
SELECT agency_id, trip_id,
    dense_rank() OVER (PARTITION BY agency_id ORDER BY pattern_trips DESC, stop_path) AS pattern_id,
    stop_path, stop_count, pattern_trips
FROM counted
