WITH feed_agency AS (
    SELECT base64url, arg_max(agency_id, entry_no) AS agency_id FROM feed_inventory GROUP BY base64url
),
reports AS (
    SELECT vehicle_id, agency_id, timestamp AS second,
        count(*) OVER (PARTITION BY vehicle_id, timestamp) AS agencies
    FROM vehicle_positions JOIN feed_agency USING (base64url)
    WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT vehicle_id, count(DISTINCT agency_id) AS agency_count, count(*) AS report_count,
    count(DISTINCT second) FILTER (agencies > 1) AS shared_instants,
    count(*) - count(DISTINCT second) AS reports_lost
FROM reports
GROUP BY vehicle_id
HAVING agency_count > 1
