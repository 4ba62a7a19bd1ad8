WITH visits AS (
    SELECT base64url, start_date, trip_id, current_stop_sequence AS stop_sequence, min(stop_id) AS stop_id,
        min(timestamp) AS arrival, max(timestamp) AS departure
    FROM vehicle_positions
    WHERE start_date IS NOT NULL AND trip_id IS NOT NULL AND current_status = 1 AND timestamp > 0
        AND current_stop_sequence IS NOT NULL AND stop_id IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT base64url, stop_id AS from_stop_id, lead(stop_id) OVER run AS to_stop_id,
        lead(arrival) OVER run - departure AS travel
    FROM visits
    WINDOW run AS (PARTITION BY base64url, start_date, trip_id ORDER BY stop_sequence)
)
SELECT base64url AS feed_base64, from_stop_id, to_stop_id, count(*) AS traversals, min(travel) AS min_s,
    list(travel ORDER BY travel)[(50 * count(*) + 99) // 100] AS median_s,
    list(travel ORDER BY travel)[(90 * count(*) + 99) // 100] AS p90_s
FROM pairs
WHERE travel > 0
GROUP BY 1, 2, 3
