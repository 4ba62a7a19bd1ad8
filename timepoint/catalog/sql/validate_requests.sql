WITH named AS (
    SELECT *, split_part(selector, '/', 1) AS agency,
        CASE WHEN strpos(selector, '/') > 0 THEN substr(selector, strpos(selector, '/') + 1) END AS named_system
    FROM feed_requests
),
judged AS (
    SELECT request_id, agency, CASE
        WHEN selector IS NULL THEN CASE
            WHEN coalesce(feed_type, '') NOT IN ('vehicle_positions', 'trip_updates', 'service_alerts')
                THEN 'bad_feed_type'
            WHEN feed_url IS NOT NULL AND feed_base64 IS NOT NULL THEN 'conflicting_feed'
            WHEN feed_url IS NULL AND feed_base64 IS NULL THEN 'missing_feed'
            WHEN start_date IS NULL OR end_date IS NULL THEN 'missing_dates'
            ELSE 'ok' END
        WHEN agency NOT IN (SELECT agency_id FROM feed_inventory) THEN 'unknown_agency'
        WHEN named_system IS NULL THEN 'ok'
        WHEN EXISTS (FROM feed_inventory WHERE agency_id = agency AND system_id = named_system) THEN 'ok'
        WHEN EXISTS (FROM feed_inventory WHERE agency_id = agency AND system_id IS NOT NULL)
            THEN 'unknown_system'
        ELSE 'no_named_systems' END AS status
    FROM named
)
SELECT request_id, status, CASE status
    WHEN 'unknown_agency'
        THEN (SELECT coalesce(string_agg(DISTINCT agency_id, ', ' ORDER BY agency_id), '') FROM feed_inventory)
    WHEN 'unknown_system'
        THEN (SELECT string_agg(DISTINCT system_id, ', ' ORDER BY system_id)
              FROM feed_inventory WHERE agency_id = agency)
    END AS choices
FROM judged
