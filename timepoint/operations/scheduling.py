"""Metrics for delays caused by insufficient scheduled running time or layover."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from timepoint.functions.clock import SECONDS_PER_HOUR, parse_gtfs_time
from timepoint.functions.filters import all_not_null
from timepoint.operations.adherence import DATED_TRIP
from timepoint.operators.percentiles import percentile, ranked_histogram
from timepoint.operators.scan import previous, scan
from timepoint.session import materialize


def compute_running_time_overruns(
    arrivals: DataFrame, scheduled_trips: DataFrame
) -> DataFrame:
    """Compute overruns of scheduled running time per route, direction and departure hour.

    Running time is measured between a trip's first and last observed stops that have a scheduled time. Adding
    `p85_overrun_s` to the schedule would keep 85% of trips within it. Outliers are not filtered, since the few
    trips distorted by clock errors have little effect on a percentile.
    """

    def elapsed_seconds(time_col: str) -> Column:
        return max_by(time_col, "stop_sequence") - min_by(time_col, "stop_sequence")

    trips = (
        arrivals.filter(all_not_null("due_s"))
        .groupBy(*DATED_TRIP)
        .agg(
            count("*").alias("calls"),
            floor(min_by("due_s", "stop_sequence") / SECONDS_PER_HOUR).alias(
                "timetable_hour"
            ),
            (elapsed_seconds("arrived_at") - elapsed_seconds("due_s")).alias("overrun"),
        )
        .filter(col("calls") > 1)
        .join(
            scheduled_trips.select(*DATED_TRIP, "route_id", "direction_id").distinct(),
            DATED_TRIP,
        )
    )
    group_keys = ["agency_id", "route_id", "direction_id", "timetable_hour"]
    return (
        ranked_histogram(trips, group_keys, "overrun")
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("trip_count"),
            F.sum(when(col("overrun") <= 0, col("frequency")).otherwise(0)).alias(
                "trips_within_time"
            ),
            percentile("overrun", 50).alias("median_overrun_s"),
            percentile("overrun", 85).alias("p85_overrun_s"),
        )
    )


def compute_knock_on_delays(
    deviations: DataFrame, scheduled_trips: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Return one row per observed trip that directly follows another observed trip in its scheduled block.

    `inherited_s` is the portion of the delay at the trip's first observed stop that is explained by the delay
    at the previous trip's last observed stop, after subtracting the layover.
    """
    arrival = parse_gtfs_time("arrival_time")
    departure = parse_gtfs_time("departure_time")
    trip_spans = stop_times.groupBy("agency_id", "trip_id").agg(
        F.min(departure).alias("leaves_s"), F.max(arrival).alias("ends_s")
    )
    observed_delays = (
        deviations.filter(all_not_null("schedule_deviation"))
        .groupBy(*DATED_TRIP)
        .agg(
            min_by("schedule_deviation", "stop_sequence").alias("start_delay_s"),
            max_by("schedule_deviation", "stop_sequence").alias("end_delay_s"),
        )
    )
    trips = (
        scheduled_trips.select(*DATED_TRIP, "block_id")
        .distinct()
        .join(trip_spans, ["agency_id", "trip_id"])
        .filter(all_not_null("block_id", "leaves_s", "ends_s"))
        .join(observed_delays, DATED_TRIP, "left")
    )
    block_keys = ["agency_id", "service_date", "block_id"]
    window_aggs = {"earlier": previous(struct("trip_id", "ends_s", "end_delay_s"))}
    layover = col("leaves_s") - col("earlier.ends_s")
    inherited_delay = greatest(
        lit(0), least("start_delay_s", col("earlier.end_delay_s") - layover)
    )
    return (
        scan(materialize(trips), block_keys, ["leaves_s", "trip_id"], window_aggs)
        .filter(all_not_null("start_delay_s", "earlier.end_delay_s"))
        .select(
            *DATED_TRIP,
            "block_id",
            col("earlier.trip_id").alias("previous_trip_id"),
            col("earlier.end_delay_s").alias("previous_delay_s"),
            layover.alias("layover_s"),
            "start_delay_s",
            inherited_delay.alias("inherited_s"),
        )
    )
