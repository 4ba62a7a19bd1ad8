WITH postings AS (FROM service_alerts WHERE entity_id IS NOT NULL AND feed_timestamp > 0),
alerts AS (
    SELECT base64url, entity_id, min(feed_timestamp) AS first_at, max(feed_timestamp) AS last_at,
        first(header_text ORDER BY feed_timestamp DESC, header_text NULLS LAST) AS header_text
    FROM postings
    GROUP BY 1, 2
),
judged AS (
    SELECT *, (
        SELECT min(feed_timestamp) FROM postings WHERE base64url = alerts.base64url AND feed_timestamp > last_at
    ) AS next_snapshot
    FROM alerts
)
SELECT base64url AS feed_base64, entity_id, make_timestamp(first_at * 1000000) AS first_seen,
    make_timestamp(last_at * 1000000) AS last_seen, header_text, next_snapshot IS NULL AS is_posted,
    make_timestamp(next_snapshot * 1000000) AS withdrawn_at
FROM judged
