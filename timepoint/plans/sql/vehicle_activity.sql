SELECT vehicle_id, vehicle_label, route_id,
    date_trunc('hour', make_timestamp(feed_timestamp * 1000000)) AS hour,
    count(*) AS updates_per_hour, count(DISTINCT trip_id) AS trips_served,
    avg(CASE WHEN speed > 0 THEN speed END) AS avg_speed_mps, max(speed) AS max_speed_mps,
    min(latitude) AS min_lat, max(latitude) AS max_lat, min(longitude) AS min_lon, max(longitude) AS max_lon,
    make_timestamp(min(feed_timestamp) * 1000000) AS first_update,
    make_timestamp(max(feed_timestamp) * 1000000) AS last_update
FROM vehicle_positions
WHERE vehicle_id IS NOT NULL
GROUP BY ALL
