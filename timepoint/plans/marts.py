"""Summary marts over staged positions: per feed and day, and per vehicle, route and hour.

Both group by snapshot time in UTC and include duplicates. Each is computed in two stages. The first reduces
positions to partial aggregates, one per combination of the ids that need distinct counts. Partial aggregates from
separate batches can be unioned, so the incremental and streaming jobs reuse the second stage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    try_divide,
    when,
)

from timepoint.functions.clock import to_utc_date, utc_hour

FEED_DAY_KEY = ("feed_url", "date")
VEHICLE_HOUR_KEY = ("vehicle_id", "vehicle_label", "route_id", "hour")

# Min/max aggregates as (output column, function, input column). The same function also merges partial results.
_TIME_RANGE_AGGS = (
    ("first_update", F.min, "feed_timestamp"),
    ("last_update", F.max, "feed_timestamp"),
)
_VEHICLE_MIN_MAX_AGGS = (
    ("max_speed_mps", F.max, "speed"),
    ("min_lat", F.min, "latitude"),
    ("max_lat", F.max, "latitude"),
    ("min_lon", F.min, "longitude"),
    ("max_lon", F.max, "longitude"),
    *_TIME_RANGE_AGGS,
)


def feed_summary(staged: DataFrame) -> DataFrame:
    """Summarize row counts, distinct vehicles, routes and trips, time range and speed per feed and day, newest first."""
    summary = summarize_feed_days(preaggregate_feed_days(staged))
    return summary.orderBy(desc_nulls_last("date"), asc_nulls_last("feed_url"))


def preaggregate_feed_days(staged: DataFrame) -> DataFrame:
    day = to_utc_date(col("feed_timestamp")).alias("date")
    return staged.groupBy("feed_url", day, "vehicle_id", "route_id", "trip_id").agg(
        *_additive_aggregates(),
        *[agg_fn(source).alias(name) for name, agg_fn, source in _TIME_RANGE_AGGS],
    )


def summarize_feed_days(partials: DataFrame, *extra_aggs: Column) -> DataFrame:
    return partials.groupBy(*FEED_DAY_KEY).agg(
        F.sum("records").alias("total_records"),
        count_distinct("vehicle_id").alias("unique_vehicles"),
        count_distinct("route_id").alias("unique_routes"),
        count_distinct("trip_id").alias("unique_trips"),
        *[agg_fn(name).alias(name) for name, agg_fn, _ in _TIME_RANGE_AGGS],
        _avg_moving_speed(),
        F.sum("moving_records").alias("records_with_speed"),
        *extra_aggs,
    )


def vehicle_activity(staged: DataFrame) -> DataFrame:
    """Summarize updates, trips, speeds, bounding box and time range per vehicle, route and hour, newest first."""
    activity = summarize_vehicle_hours(preaggregate_vehicle_hours(staged))
    return activity.orderBy(desc_nulls_last("hour"), "vehicle_id")


def preaggregate_vehicle_hours(staged: DataFrame) -> DataFrame:
    return (
        staged.filter(col("vehicle_id").isNotNull())
        .withColumn("hour", utc_hour(col("feed_timestamp")))
        .groupBy(*VEHICLE_HOUR_KEY, "trip_id")
        .agg(
            *_additive_aggregates(),
            *[
                agg_fn(source).alias(name)
                for name, agg_fn, source in _VEHICLE_MIN_MAX_AGGS
            ],
        )
    )


def summarize_vehicle_hours(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*VEHICLE_HOUR_KEY).agg(
        F.sum("records").alias("updates_per_hour"),
        count_distinct("trip_id").alias("trips_served"),
        _avg_moving_speed(),
        *[agg_fn(name).alias(name) for name, agg_fn, _ in _VEHICLE_MIN_MAX_AGGS],
    )


def merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates from separate batches by their grouping keys. Works for either mart."""
    agg_fns = {
        name: agg_fn
        for name, agg_fn, _ in _VEHICLE_MIN_MAX_AGGS
        if name in partials.columns
    }
    agg_fns |= dict.fromkeys(("records", "moving_records", "moving_speed_sum"), F.sum)
    return partials.groupBy(*partials.drop(*agg_fns).columns).agg(
        *[agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]
    )


def _additive_aggregates() -> list[Column]:
    moving_speed = when(col("speed") > 0, col("speed"))
    return [
        count("*").alias("records"),
        count(moving_speed).alias("moving_records"),
        F.sum(moving_speed).alias("moving_speed_sum"),
    ]


def _avg_moving_speed() -> Column:
    """Return the mean speed while moving, since dwell time at stops would otherwise dominate the average."""
    return try_divide(F.sum("moving_speed_sum"), F.sum("moving_records")).alias(
        "avg_speed_mps"
    )
