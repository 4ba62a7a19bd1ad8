-- Leaves out: _uuid
SELECT date AS partition_date, base64url AS feed_base64, * EXCLUDE (date, base64url) REPLACE (
    make_timestamp(feed_timestamp * 1000000) AS feed_timestamp,
    make_timestamp(active_period_start * 1000000) AS active_period_start,
    make_timestamp(active_period_end * 1000000) AS active_period_end
)
FROM service_alerts
