WITH cells AS (
    SELECT 'vehicle_positions' AS feed_type, *
    FROM (SELECT COLUMNS(* EXCLUDE (date))::VARCHAR FROM vehicle_positions)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (base64url))))
    UNION ALL
    SELECT 'trip_updates', *
    FROM (SELECT COLUMNS(* EXCLUDE (date))::VARCHAR FROM trip_updates)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (base64url))))
    UNION ALL
    SELECT 'service_alerts', *
    FROM (SELECT COLUMNS(* EXCLUDE (date))::VARCHAR FROM service_alerts)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (base64url))))
)
SELECT feed_type, base64url AS feed_base64, column_name, count(*) AS total_rows,
    count(*) - count(cell) AS null_rows, count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_rows,
    (total_rows - null_rows - blank_rows) / total_rows AS filled_share
FROM cells
GROUP BY 1, 2, 3
