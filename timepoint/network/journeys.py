"""Scheduled journeys from each agency's hub, the stop served by the most trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lead, lit, xxhash64

from timepoint.functions.aggregates import with_most
from timepoint.functions.clock import SECONDS_PER_HOUR, parse_gtfs_time
from timepoint.functions.filters import all_not_null
from timepoint.network.structure import TRIP
from timepoint.operators.graphs import earliest_paths, hash_fraction, shortest_paths
from timepoint.operators.joins import join_lookup
from timepoint.session import materialize


def find_hub_stops(stop_times: DataFrame) -> DataFrame:
    """Return each agency's stop with the most trips as `hub_stop_id`, breaking ties by smallest id."""
    trip_counts = stop_times.groupBy("agency_id", "stop_id").agg(
        count_distinct("trip_id").alias("trips")
    )
    return trip_counts.groupBy("agency_id").agg(
        with_most("stop_id", "trips").alias("hub_stop_id")
    )


def hops(stop_times: DataFrame) -> DataFrame:
    """Return the segments between consecutive timed stops of each trip, skipping untimed stops."""
    parsed_stop_times = stop_times.select(
        *TRIP,
        "stop_sequence",
        "stop_id",
        parse_gtfs_time("arrival_time").alias("arrives_at"),
        parse_gtfs_time("departure_time").alias("leaves_at"),
    )
    trip_window = Window.partitionBy(*TRIP).orderBy("stop_sequence")
    return (
        parsed_stop_times.filter(all_not_null("arrives_at", "leaves_at"))
        .distinct()
        .select(
            *TRIP,
            col("stop_id").alias("origin"),
            lead("stop_id").over(trip_window).alias("target"),
            "leaves_at",
            (lead("arrives_at").over(trip_window) - col("leaves_at")).alias("duration"),
        )
        .filter(col("duration") >= 0)
    )


def compute_shortest_ride_times(stop_times: DataFrame) -> DataFrame:
    """Compute the minimum in-vehicle time from the hub to each stop, ignoring wait and transfer times."""
    hubs = materialize(find_hub_stops(stop_times))
    edges = (
        hops(stop_times)
        .groupBy("agency_id", "origin", "target")
        .agg(
            F.min("duration").alias("duration"),
            F.min(xxhash64("trip_id")).alias("trip"),
        )
        .withColumn("leaves_at", lit(None).cast("bigint"))
    )
    source_nodes = hubs.withColumns({"node": col("hub_stop_id"), "cost": lit(0)})
    # Shard by trip so that a journey takes about one pass per transfer instead of one per stop.
    paths = shortest_paths(edges, source_nodes, ["agency_id"], hash_fraction("trip"))
    return join_lookup(paths, hubs, ["agency_id"]).select(
        "agency_id",
        col("node").alias("stop_id"),
        "hub_stop_id",
        col("cost").alias("ride_s"),
        col("hops").alias("hop_count"),
    )


def earliest_arrivals(
    stop_times: DataFrame,
    scheduled_trips: DataFrame,
    start_s: int = 7 * SECONDS_PER_HOUR,
) -> DataFrame:
    """Compute the earliest arrival at each stop per service day, starting from the hub at `start_s`."""
    hubs = materialize(find_hub_stops(stop_times))
    day_keys = ["agency_id", "service_date"]
    edges = (
        hops(stop_times)
        .filter(col("leaves_at") >= start_s)
        .join(scheduled_trips.select(*TRIP, "service_date").distinct(), list(TRIP))
        .groupBy(*day_keys, "origin", "target", "leaves_at")
        .agg(F.min("duration").alias("duration"))
    )
    source_nodes = join_lookup(
        scheduled_trips.select(*day_keys).distinct(), hubs, ["agency_id"]
    ).withColumns({"node": col("hub_stop_id"), "cost": lit(start_s)})
    return join_lookup(
        earliest_paths(edges, source_nodes, day_keys), hubs, ["agency_id"]
    ).select(
        *day_keys,
        col("node").alias("stop_id"),
        "hub_stop_id",
        col("cost").alias("arrival_s"),
        (col("cost") - start_s).alias("travel_s"),
    )
