SELECT url AS feed_url, base64url AS feed_base64, * EXCLUDE (entry_no, url, base64url),
    date_max - date_min + 1 AS days_available,
    CASE WHEN days_available <> 0 THEN total_bytes / days_available END AS avg_bytes_per_day
FROM feed_inventory
