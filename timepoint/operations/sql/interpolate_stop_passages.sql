WITH feed_agency AS (
    SELECT base64url, arg_max(agency_id, entry_no) AS agency_id FROM feed_inventory GROUP BY base64url
),
points AS (
    SELECT agency_id, start_date, trip_id, timestamp,
        min({'sequence': current_stop_sequence, 'lat': latitude, 'lon': longitude}) AS origin
    FROM vehicle_positions JOIN feed_agency USING (base64url)
    WHERE start_date IS NOT NULL AND trip_id IS NOT NULL AND current_stop_sequence IS NOT NULL AND timestamp > 0
        AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude != 0 OR longitude != 0)
    GROUP BY ALL
),
legs AS (
    SELECT *, lead(origin) OVER run AS target, lead(timestamp) OVER run - timestamp AS leg_s
    FROM points
    WINDOW run AS (PARTITION BY agency_id, start_date, trip_id ORDER BY timestamp)
),
passed AS (
    SELECT *, [
        asin(sqrt(least(1, sin(radians(point.lat - stop_lat) / 2) ** 2
            + cos(radians(stop_lat)) * cos(radians(point.lat)) * sin(radians(point.lon - stop_lon) / 2) ** 2)))
        FOR point IN [origin, target] IF stop_lat IS NOT NULL
    ] AS arcs
    FROM legs
    JOIN stop_times USING (agency_id, trip_id)
    LEFT JOIN (FROM stops WHERE stop_lat BETWEEN -90 AND 90 AND stop_lon BETWEEN -180 AND 180) USING (agency_id, stop_id)
    WHERE origin.sequence <= stop_sequence AND stop_sequence < target.sequence
    QUALIFY row_number() OVER (PARTITION BY agency_id, start_date, trip_id, stop_sequence ORDER BY timestamp) = 1
)
SELECT agency_id, start_date, trip_id, stop_sequence, stop_id, make_timestamp(timestamp * 1000000) AS leg_start, leg_s,
    leg_s * arcs[1] / nullif(arcs[1] + arcs[2], 0) AS passed_after_s
FROM passed
