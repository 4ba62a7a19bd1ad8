WITH feed_agency AS (
    SELECT base64url, arg_max(agency_id, entry_no) AS agency_id FROM feed_inventory GROUP BY base64url
),
points AS (
    SELECT base64url, vehicle_id, timestamp AS second, latitude, longitude
    FROM vehicle_positions
    WHERE vehicle_id IS NOT NULL AND timestamp > 0
        AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
    QUALIFY row_number() OVER (PARTITION BY base64url, vehicle_id, timestamp ORDER BY latitude, longitude) = 1
),
owned AS (FROM points JOIN feed_agency USING (base64url)),
nearest AS (
    SELECT base64url, vehicle_id, second, stop_id AS nearest_stop_id,
        2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(stop_lat - latitude) / 2), 2)
            + cos(radians(latitude)) * cos(radians(stop_lat)) * pow(sin(radians(stop_lon - longitude) / 2), 2)
        ))) AS distance_m
    FROM owned JOIN (FROM stops WHERE abs(stop_lat) <= 90 AND abs(stop_lon) <= 180) USING (agency_id)
    WHERE distance_m <= 150
    QUALIFY row_number() OVER (PARTITION BY base64url, vehicle_id, second ORDER BY distance_m, stop_id) = 1
)
SELECT base64url AS feed_base64, vehicle_id, make_timestamp(second * 1000000) AS event_timestamp, agency_id,
    nearest_stop_id, distance_m
FROM owned LEFT JOIN nearest USING (base64url, vehicle_id, second)
