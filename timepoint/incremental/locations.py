"""A persisted table of deduplicated locations, updated incrementally from new archive partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from timepoint.incremental.ledger import Delivery, claim_new_partitions
from timepoint.plans.locations import PING_ID, PING_KEY, location_pings
from timepoint.plans.staging import stage_positions
from timepoint.schemas import VEHICLE_POSITIONS
from timepoint.sources.archive import create_empty_feed
from timepoint.sources.tables import PartitionedTable


class LocationsTable:
    """One row per timestamp and vehicle, with its ping count and first and last source partition dates.

    The table is partitioned by service date, which is derived from the key. A merge therefore reads only the
    new positions and the table partitions they affect, even for late-arriving data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, ["service_date"])

    def merge(self, positions: DataFrame | Delivery) -> bool:
        """Merge the new partitions of `positions` and return whether there were any. The input must have row ids."""
        self._table.declare(
            _to_location_rows(
                create_empty_feed(self._table.spark, VEHICLE_POSITIONS, row_ids=True)
            ).schema
        )
        batch = claim_new_partitions(self._table, positions)
        if batch:
            self._table.upsert(
                batch.number, _to_location_rows(batch.rows), _merge_locations
            )
        return batch is not None

    def read(self) -> DataFrame:
        return self._table.read()


def _to_location_rows(positions: DataFrame) -> DataFrame:
    """Map positions to the table schema. Deduplication is left to the merge's aggregation."""
    return location_pings(stage_positions(positions), keep=["partition_date"]).select(
        *PING_KEY,
        PING_ID,
        "service_date",
        "latitude",
        "longitude",
        lit(1).cast("bigint").alias("ping_count"),
        lit(False).alias("has_dups"),
        col("partition_date").alias("first_partition_date"),
        col("partition_date").alias("last_partition_date"),
    )


def _merge_locations(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge rows by key. Existing keys keep their ping so ids stay stable; new keys use the ping with the lowest id."""
    combined = existing.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )
    return (
        combined.groupBy(*PING_KEY, "service_date")
        .agg(
            F.min(struct("is_new", PING_ID, "latitude", "longitude")).alias("kept"),
            F.sum("ping_count").alias("ping_count"),
            F.min("first_partition_date").alias("first_partition_date"),
            F.max("last_partition_date").alias("last_partition_date"),
        )
        .select("*", "kept.*", (col("ping_count") > 1).alias("has_dups"))
        .select(*existing.columns)
    )
