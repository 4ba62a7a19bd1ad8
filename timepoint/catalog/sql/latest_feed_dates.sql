WITH archived AS (
    SELECT 'vehicle_positions' AS feed_type, base64url, date, count(*) AS n FROM vehicle_positions GROUP BY 2, 3
    UNION ALL SELECT 'trip_updates', base64url, date, count(*) FROM trip_updates GROUP BY 2, 3
    UNION ALL SELECT 'service_alerts', base64url, date, count(*) FROM service_alerts GROUP BY 2, 3
)
SELECT feed_type, base64url AS feed_base64, date AS partition_date,
    row_number() OVER (PARTITION BY feed_type, base64url ORDER BY date DESC) AS recency
FROM archived
QUALIFY recency <= 10
ORDER BY feed_type, feed_base64, recency
