-- Leaves out: cluster_id
SELECT base64url AS feed_base64, route_id, count(*) AS report_count, avg((speed = 0)::INT) AS standing_share,
    avg((speed > 0 AND speed <= 6)::INT) AS slow_share, avg((speed > 6 AND speed <= 12)::INT) AS medium_share,
    avg((speed > 12)::INT) AS fast_share
FROM (SELECT DISTINCT base64url, route_id, vehicle_id, timestamp, speed FROM vehicle_positions)
WHERE route_id IS NOT NULL AND vehicle_id IS NOT NULL AND timestamp IS NOT NULL AND speed BETWEEN 0 AND 60
GROUP BY 1, 2
HAVING count(*) >= 20
