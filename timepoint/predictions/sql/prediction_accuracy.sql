WITH feed_agency AS (
    SELECT base64url, arg_max(agency_id, entry_no) AS agency_id FROM feed_inventory GROUP BY base64url
),
arrivals AS (
    SELECT agency_id, start_date, trip_id, current_stop_sequence AS stop_sequence, min(timestamp) AS arrival
    FROM vehicle_positions JOIN feed_agency USING (base64url)
    WHERE current_status = 1 AND timestamp > 0
    GROUP BY ALL
),
predictions AS (
    SELECT DISTINCT agency_id, start_date, trip_id, stop_sequence, feed_timestamp, arrival_time
    FROM trip_updates JOIN feed_agency USING (base64url)
    WHERE feed_timestamp > 0 AND arrival_time > 0
),
scored AS (
    SELECT agency_id, arrival - feed_timestamp AS horizon, arrival_time - arrival AS miss
    FROM predictions JOIN arrivals USING (agency_id, start_date, trip_id, stop_sequence)
)
SELECT agency_id,
    CASE WHEN horizon >= 900 THEN 900 WHEN horizon >= 600 THEN 600 WHEN horizon >= 360 THEN 360
        WHEN horizon >= 180 THEN 180 ELSE 0 END AS horizon_from_s,
    count(*) AS prediction_count, avg(miss) AS mean_error_s, avg(abs(miss)) AS mean_abs_error_s,
    count(*) FILTER (abs(miss) <= 60) / count(*) AS within_minute_share
FROM scored
WHERE horizon BETWEEN 0 AND 1799
GROUP BY 1, 2
