SELECT agency_id, system_id, feed_type, entry_no, url AS feed_url, base64url AS feed_base64, date_min, date_max,
    count(*) OVER feed - 1 AS replaced_entries,
    first_value(agency_name) OVER (PARTITION BY agency_id ORDER BY entry_no) AS agency_name,
    first_value(system_name) OVER (PARTITION BY agency_id, system_id ORDER BY entry_no) AS system_name,
    min(date_min) OVER one_system AS system_date_min, max(date_max) OVER one_system AS system_date_max,
    count(DISTINCT feed_type) OVER one_system AS system_feed_count
FROM feed_inventory
WINDOW feed AS (PARTITION BY agency_id, system_id, feed_type),
    one_system AS (PARTITION BY agency_id, system_id)
QUALIFY entry_no = max(entry_no) OVER feed
