"""Streaming tables of trip delays. Both are partitioned by service day, which all rows of a trip share."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_replace
from pyspark.sql.streaming import DataStreamWriter

from timepoint.catalog.feeds import with_agency
from timepoint.functions.clock import parse_compact_date, epoch_to_timestamp
from timepoint.functions.filters import all_positive, all_not_null, is_at_stop
from timepoint.operators.joins import join_within_tolerance
from timepoint.operators.spells import collapse_state_intervals
from timepoint.predictions.punctuality import LATE_THRESHOLD_S
from timepoint.schemas import AGENCY_RUN_KEY, RUN_KEY, TRIP_UPDATES, VEHICLE_POSITIONS
from timepoint.streaming.live import DailyTable, day_partition

MATCH_WITHIN_S = 120


def _service_day() -> Column:
    """Return the day partition for the run's start_date, ignoring non-digit characters."""
    return day_partition(
        parse_compact_date(regexp_replace("start_date", "[^0-9]", "")), "start_date"
    )


class LateTripEpisodes(DailyTable):
    """Intervals in which a run is more than five minutes late, with their recovery times."""

    feed_types = (TRIP_UPDATES,)
    bucket_by = RUN_KEY

    def condense(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(
                all_not_null(*RUN_KEY, "trip_delay") & all_positive("feed_timestamp")
            )
            .groupBy(*RUN_KEY, "feed_timestamp")
            .agg(F.max("trip_delay").alias("trip_delay"))
        )

    def combine(self, partial_aggregates: DataFrame) -> DataFrame:
        return self.condense(partial_aggregates)

    def derive(self, state_df: DataFrame) -> DataFrame:
        snapshots = state_df.withColumn("is_late", col("trip_delay") > LATE_THRESHOLD_S)
        return (
            collapse_state_intervals(
                snapshots, RUN_KEY, "feed_timestamp", ["is_late"], peaks=["trip_delay"]
            )
            .filter("is_late")
            .select(
                *RUN_KEY,
                epoch_to_timestamp("first_at").alias("late_from"),
                epoch_to_timestamp("last_at").alias("last_late_at"),
                epoch_to_timestamp("next_at").alias("recovered_at"),
                col("length").alias("snapshot_count"),
                col("trip_delay").alias("peak_delay"),
            )
        )

    def day(self) -> Column:
        return _service_day()


class DelaysAtStops(DailyTable):
    """Vehicle reports at stops, joined to the delays published for the same trip within `MATCH_WITHIN_S` seconds.

    The two streams are unioned, so the result does not depend on which side arrives first.
    """

    feed_types = (VEHICLE_POSITIONS, TRIP_UPDATES)
    bucket_by = AGENCY_RUN_KEY

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        inventory: DataFrame,
        buckets: int | None = None,
    ):
        super().__init__(spark, path, buckets)
        self.inventory = inventory

    def sink(self, *streams: DataFrame) -> DataStreamWriter:
        positions, trip_updates = streams
        reports = positions.filter(is_at_stop() & all_not_null(*RUN_KEY, "vehicle_id"))
        delays = trip_updates.filter(
            all_not_null(*RUN_KEY, "feed_timestamp", "trip_delay")
        )
        return super().sink(
            reports.select(*RUN_KEY, "vehicle_id", "timestamp").unionByName(
                delays.select(*RUN_KEY, "feed_timestamp", "trip_delay"),
                allowMissingColumns=True,
            )
        )

    def condense(self, df: DataFrame) -> DataFrame:
        return with_agency(df, self.inventory).drop("feed_base64").distinct()

    def combine(self, partial_aggregates: DataFrame) -> DataFrame:
        return partial_aggregates.distinct()

    def derive(self, state_df: DataFrame) -> DataFrame:
        reports = state_df.filter(all_not_null("timestamp")).select(
            *AGENCY_RUN_KEY, "vehicle_id", "timestamp"
        )
        snapshots = (
            state_df.filter(all_not_null("feed_timestamp"))
            .groupBy(*AGENCY_RUN_KEY, "feed_timestamp")
            .agg(
                F.min("trip_delay").alias("min_delay"),
                F.max("trip_delay").alias("max_delay"),
            )
        )
        return (
            join_within_tolerance(
                reports,
                snapshots,
                AGENCY_RUN_KEY,
                "timestamp",
                "feed_timestamp",
                MATCH_WITHIN_S,
            )
            .groupBy(
                *AGENCY_RUN_KEY,
                "vehicle_id",
                epoch_to_timestamp("timestamp").alias("event_timestamp"),
            )
            .agg(
                count("feed_timestamp").alias("snapshot_count"),
                F.min("min_delay").alias("min_delay"),
                F.max("max_delay").alias("max_delay"),
            )
        )

    def day(self) -> Column:
        return _service_day()
