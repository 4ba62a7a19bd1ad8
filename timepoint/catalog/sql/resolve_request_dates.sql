WITH resolved AS (
    SELECT request_id, agency_id, CASE WHEN strpos(selector, '/') > 0 THEN system_id END AS system_id,
        min(coalesce(start_date, date_min)) AS start_date, max(coalesce(end_date, date_max)) AS end_date
    FROM feed_requests
    JOIN feed_inventory ON agency_id = split_part(selector, '/', 1)
    WHERE strpos(selector, '/') = 0 OR system_id = substr(selector, strpos(selector, '/') + 1)
    GROUP BY 1, 2, 3
),
coverage AS (
    SELECT agency_id, min(date_min) AS coverage_start, max(date_max) AS coverage_end
    FROM feed_inventory
    GROUP BY 1
)
SELECT resolved.*, end_date - start_date + 1 AS days_requested, coverage_start, coverage_end,
    start_date < coverage_start OR end_date > coverage_end AS outside_coverage
FROM resolved JOIN coverage USING (agency_id)
