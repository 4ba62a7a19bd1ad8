WITH archived AS (
    SELECT 'vehicle_positions' AS feed_type, base64url, date, count(*) AS n FROM vehicle_positions GROUP BY 2, 3
    UNION ALL SELECT 'trip_updates', base64url, date, count(*) FROM trip_updates GROUP BY 2, 3
    UNION ALL SELECT 'service_alerts', base64url, date, count(*) FROM service_alerts GROUP BY 2, 3
),
stated AS (FROM feed_inventory QUALIFY entry_no = max(entry_no) OVER (PARTITION BY feed_type, base64url)),
promised AS (
    SELECT feed_type, base64url, agency_id,
        unnest(generate_series(date_min, date_max, INTERVAL 1 DAY))::DATE AS date
    FROM stated
),
missing AS (
    SELECT *, date - (row_number() OVER (PARTITION BY feed_type, base64url ORDER BY date))::INT AS stretch
    FROM promised ANTI JOIN archived USING (feed_type, base64url, date)
)
SELECT feed_type, base64url AS feed_base64, min(date) AS gap_start, max(date) AS gap_end,
    count(*) AS missing_days, agency_id
FROM missing
GROUP BY feed_type, base64url, agency_id, stretch
