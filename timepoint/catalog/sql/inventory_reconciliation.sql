WITH archived AS (
    SELECT 'vehicle_positions' AS feed_type, base64url, date, count(*) AS n FROM vehicle_positions GROUP BY 2, 3
    UNION ALL SELECT 'trip_updates', base64url, date, count(*) FROM trip_updates GROUP BY 2, 3
    UNION ALL SELECT 'service_alerts', base64url, date, count(*) FROM service_alerts GROUP BY 2, 3
),
actual AS (
    SELECT feed_type, base64url, min(date) AS first_day, max(date) AS last_day, count(*) AS day_count,
        sum(n)::BIGINT AS records
    FROM archived
    GROUP BY ALL
),
stated AS (FROM feed_inventory QUALIFY entry_no = max(entry_no) OVER (PARTITION BY feed_type, base64url))
SELECT feed_type, base64url AS feed_base64, date_min AS stated_date_min, date_max AS stated_date_max,
    total_records AS stated_records, first_day AS actual_date_min, last_day AS actual_date_max,
    coalesce(day_count, 0) AS actual_days, coalesce(records, 0) AS actual_records,
    CASE WHEN entry_no IS NULL THEN 'unlisted'
        WHEN records IS NULL THEN 'no_data'
        WHEN date_min <> first_day OR date_max <> last_day THEN 'dates_differ'
        WHEN total_records IS DISTINCT FROM records THEN 'records_differ'
        ELSE 'match' END AS status
FROM stated FULL JOIN actual USING (feed_type, base64url)
