WITH periods AS (
    SELECT base64url, entity_id, coalesce(route_id, trip_route_id) AS route,
        coalesce(min(active_period_start) FILTER (active_period_start > 0), min(feed_timestamp)) AS starts,
        coalesce(max(active_period_end) FILTER (active_period_end > 0), max(feed_timestamp)) AS ends
    FROM service_alerts
    WHERE entity_id IS NOT NULL AND feed_timestamp > 0 AND route IS NOT NULL
    GROUP BY 1, 2, 3
    HAVING ends > starts
),
opened AS (
    SELECT *, coalesce(starts > max(ends) OVER (
        PARTITION BY base64url, route ORDER BY starts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM periods
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY base64url, route ORDER BY starts) AS disruption
    FROM opened
)
SELECT base64url AS feed_base64, route AS route_id, make_timestamp(min(starts) * 1000000) AS disrupted_from,
    make_timestamp(max(ends) * 1000000) AS disrupted_until, max(ends) - min(starts) AS duration_s,
    count(*) AS alert_count
FROM numbered
GROUP BY base64url, route, disruption
