WITH feed_agency AS (
    SELECT base64url, arg_max(agency_id, entry_no) AS agency_id FROM feed_inventory GROUP BY base64url
),
periods AS (
    SELECT base64url, entity_id, coalesce(route_id, trip_route_id) AS route,
        coalesce(min(active_period_start) FILTER (active_period_start > 0), min(feed_timestamp)) AS starts,
        coalesce(max(active_period_end) FILTER (active_period_end > 0), max(feed_timestamp)) AS ends
    FROM service_alerts
    WHERE entity_id IS NOT NULL AND feed_timestamp > 0 AND route IS NOT NULL
    GROUP BY 1, 2, 3
    HAVING ends > starts
),
observations AS (
    SELECT DISTINCT agency_id, route_id AS route, trip_id, feed_timestamp AS second, trip_delay
    FROM trip_updates JOIN feed_agency USING (base64url)
    WHERE trip_id IS NOT NULL AND feed_timestamp > 0 AND trip_delay IS NOT NULL
)
SELECT base64url AS feed_base64, entity_id, route AS route_id, agency_id,
    make_timestamp(starts * 1000000) AS period_start, make_timestamp(ends * 1000000) AS period_end,
    count(*) FILTER (second >= starts AND second < ends) AS observations_during,
    avg(trip_delay) FILTER (second >= starts AND second < ends) AS mean_delay_during_s,
    avg(trip_delay) FILTER (second < starts OR second >= ends) AS mean_delay_outside_s
FROM periods JOIN feed_agency USING (base64url) LEFT JOIN observations USING (agency_id, route)
GROUP BY base64url, entity_id, route, agency_id, starts, ends
