"""Rider wait time metrics, computed from vehicle positions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    sequence,
    try_divide,
)

from timepoint.functions.filters import all_not_null, is_at_stop
from timepoint.operators.joins import join_asof
from timepoint.operators.scan import previous, scan
from timepoint.schemas import RUN_KEY

BUNCHING_THRESHOLD_S = 120
SERVICE_BREAK_S = 3600


def compute_route_bunching(positions: DataFrame) -> DataFrame:
    """Compute headways, bunching counts and a randomly arriving rider's expected wait per route and direction."""
    route_keys = ["feed_base64", "route_id", "direction_id"]
    stop_keys = [*route_keys, "start_date", "stop_id"]
    arrivals = (
        positions.filter(is_at_stop() & all_not_null(*stop_keys, "trip_id"))
        .groupBy(*stop_keys, "trip_id")
        .agg(F.min("timestamp").alias("arrived_at"))
    )
    headway = col("arrived_at") - col("leader_at")
    return (
        scan(
            arrivals,
            stop_keys,
            ["arrived_at", "trip_id"],
            {"leader_at": previous("arrived_at")},
        )
        .filter(headway <= SERVICE_BREAK_S)
        .groupBy(*route_keys)
        .agg(
            count("*").alias("headway_count"),
            avg(headway).alias("mean_headway_s"),
            count_if(headway < BUNCHING_THRESHOLD_S).alias("bunched_count"),
            try_divide(F.sum(headway * headway), 2 * F.sum(headway)).alias(
                "expected_wait_s"
            ),
        )
    )


def compute_transfer_waits(
    positions: DataFrame, min_wait_s: int = 60, max_wait_s: int = 1800
) -> DataFrame:
    """Compute wait times from each route's arrivals to every other route's next departure at the same stop.

    Each arrival is replicated once per route departing the stop around that time, and an as-of join finds
    that route's departure. This avoids a pairwise self-join of stop visits.
    """
    stop_keys = ["feed_base64", "stop_id"]
    visits = (
        positions.filter(
            is_at_stop()
            & all_not_null(*RUN_KEY, "route_id", "stop_id", "current_stop_sequence")
        )
        .groupBy(*RUN_KEY, "route_id", "stop_id", "current_stop_sequence")
        .agg(
            F.min("timestamp").alias("arrived_at"), F.max("timestamp").alias("left_at")
        )
    )
    arrivals = visits.groupBy(
        *stop_keys, col("route_id").alias("from_route_id"), "arrived_at"
    ).count()
    departures = visits.select(
        *stop_keys, col("route_id").alias("to_route_id"), "left_at"
    ).distinct()

    def to_bucket(time_s: Column) -> Column:
        return floor(time_s / max_wait_s)

    arrival_buckets = sequence(
        to_bucket(col("left_at") - max_wait_s), to_bucket(col("left_at") - min_wait_s)
    )
    departing_routes = departures.select(
        *stop_keys, "to_route_id", explode(arrival_buckets).alias("slot")
    ).distinct()
    candidate_transfers = (
        arrivals.withColumn("slot", to_bucket(col("arrived_at")))
        .join(departing_routes, [*stop_keys, "slot"])
        .filter(col("from_route_id") != col("to_route_id"))
    )
    # Negate the timestamps so that the backward as-of join finds the next departure.
    connections = join_asof(
        candidate_transfers.withColumn("ready", -(col("arrived_at") + min_wait_s)),
        departures.withColumn("leaving", -col("left_at")),
        [*stop_keys, "to_route_id"],
        "ready",
        "leaving",
        max_wait_s - min_wait_s,
    )
    wait = col("left_at") - col("arrived_at")
    return (
        connections.filter(all_not_null("left_at"))
        .groupBy(*stop_keys, "from_route_id", "to_route_id")
        .agg(
            F.sum("count").alias("connection_count"),
            (F.sum(wait * col("count")) / F.sum("count")).alias("mean_wait_s"),
            F.max(wait).alias("max_wait_s"),
        )
    )
