"""A persisted daily feed summary, refreshed incrementally as archive partitions arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from timepoint.incremental.ledger import Delivery, claim_new_partitions
from timepoint.plans.marts import (
    FEED_DAY_KEY,
    summarize_feed_days,
    preaggregate_feed_days,
)
from timepoint.plans.staging import stage_positions
from timepoint.schemas import VEHICLE_POSITIONS
from timepoint.sources.archive import create_empty_feed
from timepoint.sources.tables import BatchLog, PartitionedTable, upsert_by_key


class FeedSummaryTable:
    """The feed summary mart as an incrementally maintained table.

    Distinct counts are not additive, so each batch's partial aggregates are stored alongside the table. This
    lets late-arriving rows update an earlier day exactly, without rereading that day's positions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._summary = PartitionedTable(spark, path, ["date"])
        self._tallies = BatchLog(spark, f"{path}/_state/tallies", "date")

    def refresh(self, positions: DataFrame | Delivery) -> int | None:
        """Upsert the summary rows affected by new partitions of `positions`.

        Returns the batch number, or None if there were no new partitions.
        """
        empty_aggregates = _compute_partial_aggregates(
            create_empty_feed(self._summary.spark, VEHICLE_POSITIONS)
        )
        self._summary.declare(
            _merge_partial_aggregates(
                empty_aggregates.withColumn("batch", lit(0))
            ).schema
        )
        batch = claim_new_partitions(self._summary, positions)
        if batch is None:
            return None
        partitions = self._tallies.add(
            batch.number, _compute_partial_aggregates(batch.rows)
        )
        batch_filter = col("batch").isin(*self._summary.applied_batches(), batch.number)
        updates = _merge_partial_aggregates(
            self._tallies.read(partitions).filter(batch_filter)
        ).filter(col("last_batch") == batch.number)
        self._summary.upsert(
            batch.number, updates, upsert_by_key(FEED_DAY_KEY), partitions
        )
        return batch.number

    def read(self) -> DataFrame:
        return self._summary.read().drop("first_batch", "last_batch")

    def changes(self, latest_batch_id: int | None) -> DataFrame:
        """Return the full summary, with `refresh_action` showing how the latest refresh affected each row."""
        action = (
            when(col("first_batch") == lit(latest_batch_id), "inserted")
            .when(col("last_batch") == lit(latest_batch_id), "updated")
            .otherwise("kept")
        )
        return (
            self._summary.read()
            .withColumn("refresh_action", action)
            .drop("first_batch", "last_batch")
        )


def _compute_partial_aggregates(positions: DataFrame) -> DataFrame:
    return preaggregate_feed_days(stage_positions(positions))


def _merge_partial_aggregates(aggregates: DataFrame) -> DataFrame:
    return summarize_feed_days(
        aggregates,
        F.min("batch").alias("first_batch"),
        F.max("batch").alias("last_batch"),
    )
