"""Streaming versions of the staging, location and summary models. They share their logic with the batch models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from timepoint.functions.clock import to_utc_date
from timepoint.plans import marts
from timepoint.plans.locations import PING_KEY, drop_duplicates, location_pings
from timepoint.plans.staging import stage_feed, stage_positions
from timepoint.sources.archive import create_empty_feed
from timepoint.streaming.live import DailyTable, StreamingTable, day_partition


class StagedFeed(StreamingTable):
    """Staging table for one feed type, with exactly-once writes. Row IDs match those of the batch model."""

    def __init__(self, spark: SparkSession, path: str, feed_type: str):
        super().__init__(spark, path)
        self.feed_type = feed_type
        self.feed_types = (feed_type,)

    def sink(self, *streams: DataFrame) -> DataStreamWriter:
        staged_df = stage_feed(*streams, self.feed_type)
        return (
            staged_df.writeStream.format("parquet")
            .partitionBy("partition_date")
            .option("path", self._table)
        )

    def read(self) -> DataFrame:
        schema = stage_feed(
            create_empty_feed(self.spark, self.feed_type, row_ids=True), self.feed_type
        ).schema
        return self.spark.read.schema(schema).parquet(self._table).select(*schema.names)

    @property
    def _table(self) -> str:
        return f"{self.path}/table"


class Locations(StreamingTable):
    """Locations fact table, deduplicated by keeping the first ping to arrive for each vehicle and timestamp."""

    def sink(self, *streams: DataFrame) -> DataStreamWriter:
        return location_pings(stage_positions(*streams)).writeStream.foreachBatch(
            self.absorb
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append pings whose keys are not in earlier batches. Only keys for this batch's service dates are read."""
        table = self.log("table", "service_date")
        table.declare(batch_df.withColumn("batch", lit(batch_id)).schema)
        existing_df = table.read(table.partitions_of(batch_df)).filter(
            col("batch") < batch_id
        )
        deduped_df = drop_duplicates(batch_df)
        table.add(
            batch_id,
            deduped_df.join(
                existing_df,
                [deduped_df[name].eqNullSafe(existing_df[name]) for name in PING_KEY],
                "left_anti",
            ),
        )

    def read(self) -> DataFrame:
        return self.log("table", "service_date").read().drop("batch")


class FeedSummary(DailyTable):
    """Daily feed summary with exact distinct counts."""

    bucket_by = ("feed_url",)

    def condense(self, df: DataFrame) -> DataFrame:
        return marts.preaggregate_feed_days(stage_positions(df))

    def combine(self, partial_aggregates: DataFrame) -> DataFrame:
        return marts.merge_partial_aggregates(partial_aggregates)

    def derive(self, state_df: DataFrame) -> DataFrame:
        return marts.summarize_feed_days(state_df)

    def day(self) -> Column:
        return day_partition(col("date"), "date")


class VehicleActivity(DailyTable):
    """Activity aggregated by vehicle, route and hour."""

    bucket_by = ("vehicle_id",)

    def condense(self, df: DataFrame) -> DataFrame:
        return marts.preaggregate_vehicle_hours(stage_positions(df))

    def combine(self, partial_aggregates: DataFrame) -> DataFrame:
        return marts.merge_partial_aggregates(partial_aggregates)

    def derive(self, state_df: DataFrame) -> DataFrame:
        return marts.summarize_vehicle_hours(state_df)

    def day(self) -> Column:
        return day_partition(to_utc_date(col("hour")), "hour")
