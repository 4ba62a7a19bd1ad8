-- The true counts. The estimates equal them up to 8,192 distinct values.
SELECT base64url AS feed_base64, partition_date, count(*) AS total_records,
    count(DISTINCT vehicle_id) AS vehicles_estimate, count(DISTINCT trip_id) AS trips_estimate,
    count(DISTINCT timestamp || ' ' || vehicle_id) AS reports_estimate
FROM (SELECT DISTINCT base64url, date AS partition_date FROM vehicle_positions)
JOIN vehicle_positions USING (base64url)
WHERE date BETWEEN partition_date - 6 AND partition_date
GROUP BY 1, 2
