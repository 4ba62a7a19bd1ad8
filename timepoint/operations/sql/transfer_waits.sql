WITH visits AS (
    SELECT base64url, start_date, trip_id, route_id, stop_id, current_stop_sequence,
        min(timestamp) AS arrival, max(timestamp) AS departure
    FROM vehicle_positions
    WHERE current_status = 1 AND timestamp > 0 AND start_date IS NOT NULL AND trip_id IS NOT NULL
        AND route_id IS NOT NULL AND stop_id IS NOT NULL AND current_stop_sequence IS NOT NULL
    GROUP BY ALL
),
connections AS (
    SELECT visit.*, onward.route_id AS to_route_id, min(onward.departure - visit.arrival) AS wait
    FROM visits visit JOIN visits onward USING (base64url, stop_id)
    WHERE onward.route_id <> visit.route_id AND onward.departure - visit.arrival BETWEEN 60 AND 1800
    GROUP BY ALL
)
SELECT base64url AS feed_base64, stop_id, route_id AS from_route_id, to_route_id, count(*) AS connection_count,
    avg(wait) AS mean_wait_s, max(wait) AS max_wait_s
FROM connections
GROUP BY ALL
