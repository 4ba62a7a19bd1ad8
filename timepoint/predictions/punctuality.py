"""Punctuality metrics based on each stop's final prediction, the feed's best proxy for actual times."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lead,
    row_number,
    struct,
    try_divide,
    when,
)

from timepoint.functions.clock import epoch_to_timestamp
from timepoint.functions.filters import all_positive, all_not_null
from timepoint.schemas import RUN_KEY, RUN_SORT_KEY, STOP_SKIPPED, TRIP_CANCELLED

EARLY_THRESHOLD_S = -60
LATE_THRESHOLD_S = 300

# Larger delays mostly come from predictions that are off by an hour or a day.
MAX_VALID_DELAY_S = 1800


def filter_valid_predictions(trip_updates: DataFrame) -> DataFrame:
    """Keep predictions with a run key, stop sequence, snapshot timestamp and plausible arrival delay."""
    has_valid_delay = col("arrival_delay").between(
        -MAX_VALID_DELAY_S, MAX_VALID_DELAY_S
    )
    return trip_updates.filter(
        all_not_null(*RUN_KEY, "stop_sequence")
        & all_positive("feed_timestamp")
        & has_valid_delay
    )


def get_final_predictions(trip_updates: DataFrame) -> DataFrame:
    """Return the latest prediction for each stop of each run, taking all of its fields from the same row."""
    prediction_struct = struct(
        "feed_timestamp",
        "arrival_time",
        "arrival_delay",
        "departure_time",
        "departure_delay",
        "stop_schedule_relationship",
        "stop_id",
    )
    return (
        trip_updates.filter(
            all_not_null(*RUN_KEY, "stop_sequence") & all_positive("feed_timestamp")
        )
        .groupBy(*RUN_SORT_KEY, "stop_sequence")
        .agg(
            F.max(prediction_struct).alias("last"),
            count_distinct("feed_timestamp").alias("snapshot_count"),
        )
        .select(
            *RUN_KEY,
            "stop_sequence",
            "last.stop_id",
            epoch_to_timestamp("last.feed_timestamp").alias("predicted_at"),
            epoch_to_timestamp("last.arrival_time").alias("arrival_time"),
            "last.arrival_delay",
            epoch_to_timestamp("last.departure_time").alias("departure_time"),
            "last.departure_delay",
            "last.stop_schedule_relationship",
            "snapshot_count",
        )
    )


def compute_on_time_performance(trip_updates: DataFrame) -> DataFrame:
    """Count cancelled trips and skipped, early, on-time and late stop visits per route and service day."""

    def get_latest_value(value: Column) -> Column:
        """Return the value from the stop visit's latest snapshot, taking the maximum on ties."""
        return F.max(struct("feed_timestamp", value.alias("value")))["value"]

    route_day_key = ["feed_base64", "route_id", "start_date"]
    stop_visits = (
        trip_updates.filter(
            all_not_null(*route_day_key, "trip_id") & all_positive("feed_timestamp")
        )
        .groupBy("trip_id", "stop_sequence", *route_day_key)
        .agg(
            count_if(col("schedule_relationship") == TRIP_CANCELLED).alias(
                "cancellations"
            ),
            get_latest_value(col("stop_schedule_relationship") == STOP_SKIPPED).alias(
                "is_skipped"
            ),
            coalesce(
                get_latest_value(col("arrival_delay")),
                get_latest_value(col("departure_delay")),
            ).alias("delay"),
        )
    )
    outcome_columns = ["skipped_calls", "early_calls", "on_time_calls", "late_calls"]
    outcome = (
        when(isnull("stop_sequence"), None)
        .when(col("is_skipped"), "skipped_calls")
        .when(col("delay") < EARLY_THRESHOLD_S, "early_calls")
        .when(col("delay") <= LATE_THRESHOLD_S, "on_time_calls")
        .when(col("delay") > LATE_THRESHOLD_S, "late_calls")
    )
    trips = stop_visits.groupBy(*route_day_key, "trip_id").agg(
        (F.sum("cancellations") > 0).alias("is_cancelled"),
        *[count_if(outcome == name).alias(name) for name in outcome_columns],
    )
    measured_visit_count = col("early_calls") + col("on_time_calls") + col("late_calls")
    return (
        trips.groupBy(*route_day_key)
        .agg(
            count("*").alias("trip_count"),
            count_if("is_cancelled").alias("cancelled_trips"),
            *[
                F.sum(when(col("is_cancelled"), 0).otherwise(col(name))).alias(name)
                for name in outcome_columns
            ],
        )
        .withColumn("on_time_share", try_divide("on_time_calls", measured_visit_count))
    )


def rank_segments_by_delay(trip_updates: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each feed's `top_n` stop-to-stop segments, ranked by total increase in delay."""
    latest_prediction = F.max(
        struct("feed_timestamp", "arrival_delay", "stop_id")
    ).alias("last")
    stop_visits = (
        filter_valid_predictions(trip_updates)
        .filter(all_not_null("stop_id"))
        .groupBy(*RUN_SORT_KEY, "stop_sequence")
        .agg(latest_prediction)
    )
    run_window = Window.partitionBy(*RUN_KEY).orderBy("stop_sequence")
    delay_deltas = stop_visits.select(
        "feed_base64",
        col("last.stop_id").alias("from_stop_id"),
        lead("last.stop_id").over(run_window).alias("to_stop_id"),
        (lead("last.arrival_delay").over(run_window) - col("last.arrival_delay")).alias(
            "gain"
        ),
    )
    segments = (
        delay_deltas.filter(all_not_null("gain"))
        .groupBy("feed_base64", "from_stop_id", "to_stop_id")
        .agg(
            count("*").alias("traversals"),
            F.sum("gain").alias("total_gain_s"),
            avg("gain").alias("mean_gain_s"),
        )
    )
    rank_window = Window.partitionBy("feed_base64").orderBy(
        desc("total_gain_s"), "from_stop_id", "to_stop_id"
    )
    return (
        segments.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("feed_base64", col("place").cast("bigint"), *segments.columns[1:])
    )
