SELECT base64url AS feed_base64, stop_id, count(*) AS estimated_rows,
    (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM vehicle_positions
WHERE stop_id IS NOT NULL
GROUP BY 1, 2
QUALIFY estimated_rows * 1000 >= total_rows
