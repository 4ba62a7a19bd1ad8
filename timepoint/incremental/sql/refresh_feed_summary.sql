SELECT feed_url, make_timestamp(feed_timestamp * 1000000)::DATE AS date, count(*) AS total_records,
    count(DISTINCT vehicle_id) AS unique_vehicles, count(DISTINCT route_id) AS unique_routes,
    count(DISTINCT trip_id) AS unique_trips,
    make_timestamp(min(feed_timestamp) * 1000000) AS first_update,
    make_timestamp(max(feed_timestamp) * 1000000) AS last_update,
    avg(speed) FILTER (speed > 0) AS avg_speed_mps, count(*) FILTER (speed > 0) AS records_with_speed,
    CASE WHEN max(p.date) < DATE '2026-03-08' THEN 'kept'
        WHEN min(p.date) >= DATE '2026-03-08' THEN 'inserted'
        ELSE 'updated' END AS refresh_action
FROM vehicle_positions p
GROUP BY 1, 2
