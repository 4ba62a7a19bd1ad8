-- Leaves out: _uuid
SELECT date AS partition_date, base64url AS feed_base64, * EXCLUDE (date, base64url) REPLACE (
    make_timestamp(feed_timestamp * 1000000) AS feed_timestamp,
    make_timestamp(trip_timestamp * 1000000) AS trip_timestamp,
    make_timestamp(arrival_time * 1000000) AS arrival_time,
    make_timestamp(departure_time * 1000000) AS departure_time
)
FROM trip_updates
