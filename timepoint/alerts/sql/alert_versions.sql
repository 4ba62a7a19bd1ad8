WITH snapshots AS (
    SELECT base64url, entity_id, feed_timestamp,
        struct_pack(
            header_text, description_text, cause, effect, severity_level, active_period_start, active_period_end
        ) AS wording
    FROM service_alerts
    WHERE entity_id IS NOT NULL AND feed_timestamp > 0
    QUALIFY row_number() OVER (
        PARTITION BY base64url, entity_id, feed_timestamp
        ORDER BY header_text NULLS FIRST, description_text NULLS FIRST, cause NULLS FIRST, effect NULLS FIRST,
            severity_level NULLS FIRST, active_period_start NULLS FIRST, active_period_end NULLS FIRST
    ) = 1
),
compared AS (
    SELECT *, wording IS DISTINCT FROM lag(wording) OVER alert AS is_new,
        lead(feed_timestamp) OVER alert AS next_snapshot
    FROM snapshots
    WINDOW alert AS (PARTITION BY base64url, entity_id ORDER BY feed_timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY base64url, entity_id ORDER BY feed_timestamp)
        AS version_no
    FROM compared
)
SELECT base64url AS feed_base64, entity_id, version_no,
    make_timestamp(min(feed_timestamp) * 1000000) AS valid_from,
    make_timestamp(last(next_snapshot ORDER BY feed_timestamp) * 1000000) AS valid_to,
    make_timestamp(max(feed_timestamp) * 1000000) AS last_seen, count(*) AS snapshot_count,
    wording.header_text, wording.description_text, wording.cause, wording.effect, wording.severity_level,
    make_timestamp(wording.active_period_start * 1000000) AS active_period_start,
    make_timestamp(wording.active_period_end * 1000000) AS active_period_end
FROM numbered
GROUP BY base64url, entity_id, version_no, wording
