WITH partitions AS (
    SELECT base64url, date, count(*) AS total_rows,
        count(DISTINCT feed_timestamp) FILTER (feed_timestamp > 0) AS snapshots,
        (count(*) - count(DISTINCT (timestamp, vehicle_id))) / count(*) AS duplicate_share,
        count(*) FILTER (feed_timestamp > 0 AND feed_timestamp < epoch(date)) AS late_filed_rows,
        count(*) FILTER (feed_timestamp > 0 AND timestamp > feed_timestamp) AS future_rows,
        list_sort(list(feed_timestamp - timestamp) FILTER (feed_timestamp > 0 AND timestamp > 0)) AS ages
    FROM vehicle_positions
    GROUP BY 1, 2
)
SELECT base64url AS feed_base64, date AS partition_date, * EXCLUDE (base64url, date, ages),
    ages[(50 * len(ages) + 99) // 100] AS median_age_s, ages[(95 * len(ages) + 99) // 100] AS p95_age_s
FROM partitions
