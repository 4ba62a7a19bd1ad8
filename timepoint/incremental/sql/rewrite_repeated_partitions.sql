WITH distinct_rows AS (SELECT *, count(*) AS copies FROM trip_updates GROUP BY ALL)
SELECT date AS partition_date, base64url AS feed_base64, sum(copies)::BIGINT AS rows_before,
    count(*) AS rows_after, max(copies) > 1 AS rewritten
FROM distinct_rows
GROUP BY date, base64url
