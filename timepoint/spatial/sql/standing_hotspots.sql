WITH RECURSIVE dense AS (
    SELECT floor(latitude * 5000)::BIGINT AS y, floor(longitude * 5000)::BIGINT AS x,
        count(DISTINCT (base64url, vehicle_id, timestamp)) AS reports
    FROM vehicle_positions
    WHERE speed = 0 AND vehicle_id IS NOT NULL AND timestamp > 0
        AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
    GROUP BY 1, 2
    HAVING reports >= 3
),
around AS (SELECT y, x, y + dy AS near_y, x + dx AS near_x FROM dense, range(-1, 2) a(dy), range(-1, 2) b(dx)),
reach (y, x, near_y, near_x) AS (
    SELECT y, x, y, x FROM dense
    UNION
    SELECT reach.y, reach.x, around.y, around.x FROM reach JOIN around USING (near_y, near_x)
),
labelled AS (SELECT y, x, min([near_y, near_x]) AS corner FROM reach GROUP BY y, x)
SELECT corner[1] AS cell_y, corner[2] AS cell_x, count(*) AS cell_count, sum(reports)::BIGINT AS report_count,
    max(reports) AS peak_reports
FROM labelled JOIN dense USING (y, x)
GROUP BY corner
