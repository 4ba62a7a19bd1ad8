"""Base classes and partitioning helpers for streaming tables."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, pmod, when, xxhash64, year
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from timepoint.schemas import VEHICLE_POSITIONS
from timepoint.session import qualify_path
from timepoint.sources import files
from timepoint.sources.archive import stream_feed
from timepoint.sources.tables import BatchLog, PartitionedTable

_CORES_PER_BUCKET = 8

# Number of partitions per bucket for rows with a missing date or an implausible one from a faulty clock.
_INVALID_DAY_PARTITIONS = 16
_PLAUSIBLE_YEARS = (2000, 2099)


def day_partition(day: Column, source_col: Column | str) -> Column:
    """Return the partition value for `day`. Null or implausible dates are hash-partitioned by `source_col`."""
    fallback_partition = concat(
        lit("odd"), pmod(F.hash(source_col), lit(_INVALID_DAY_PARTITIONS))
    )
    return when(year(day).between(*_PLAUSIBLE_YEARS), day.cast("string")).otherwise(
        fallback_partition
    )


class StreamingTable(ABC):
    """Base class for a table stored under `path` alongside its streaming checkpoint.

    Keys are hashed into `buckets`, by default one per eight cores. The bucket count is fixed at table creation.
    """

    feed_types: tuple[str, ...] = (VEHICLE_POSITIONS,)

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self._wanted_buckets = buckets or -(
            -spark.sparkContext.defaultParallelism // _CORES_PER_BUCKET
        )

    def start(
        self,
        archive_path: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Ingest new archive files every `interval`. Without an interval, process the available files and stop."""
        streams = [
            stream_feed(self.spark, archive_path, feed_type, files_per_batch)
            for feed_type in self.feed_types
        ]
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.sink(*streams)
            .trigger(**trigger)
            .start(checkpointLocation=f"{self.path}/checkpoint")
        )

    def catch_up(self, archive_path: str, files_per_batch: int | None = None) -> None:
        """Ingest all files that have arrived since the last run, blocking until done."""
        self.start(archive_path, files_per_batch=files_per_batch).awaitTermination()

    @abstractmethod
    def sink(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer for the `feed_types` streams. Spark replays any batch interrupted by a crash."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def stored(self, *partition_by: str, name: str = "table") -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.path}/{name}", partition_by)

    def log(self, name: str, partition_by: str) -> BatchLog:
        return BatchLog(self.spark, f"{self.path}/{name}", partition_by)

    def bucket(self, *keys: str) -> Column:
        return pmod(xxhash64(*keys), lit(self._buckets))

    @cached_property
    def _buckets(self) -> int:
        if not files.exists(metadata_path := f"{self.path}/_buckets"):
            if files.exists(f"{self.path}/table"):
                raise ValueError(
                    f"{self.path} was written without buckets by version 0.1. Stream into a new folder."
                )
            files.write_text(metadata_path, str(self._wanted_buckets))
        return int(files.read_text(metadata_path))


class DailyTable(StreamingTable):
    """Streaming table derived from pre-aggregated state that each batch is merged into.

    A batch reads and rewrites only the day and bucket partitions of its own rows. State grows with the amount
    of distinct data, not with the number of batches. Updates are idempotent and independent of arrival order.
    Additional input must never leave an existing output partition empty.
    """

    bucket_by: tuple[str, ...]

    @abstractmethod
    def condense(self, df: DataFrame) -> DataFrame:
        """Pre-aggregate one batch into the minimal state that the table needs."""

    @abstractmethod
    def combine(self, partial_aggregates: DataFrame) -> DataFrame:
        """Merge partial aggregates from several batches. The result must match processing them as one batch."""

    @abstractmethod
    def derive(self, state_df: DataFrame) -> DataFrame:
        """Compute output rows from the merged state of a subset of partitions."""

    @abstractmethod
    def day(self) -> Column:
        """Return the `day_partition` expression shared by a state row and the output rows derived from it."""

    def sink(self, *streams: DataFrame) -> DataStreamWriter:
        (stream_df,) = streams
        return stream_df.writeStream.foreachBatch(self.absorb)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        partition_cols = {"bucket": self.bucket(*self.bucket_by), "day": self.day()}

        def merge(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return self.combine(
                existing_df.unionByName(new_df).drop(*partition_cols)
            ).withColumns(partition_cols)

        state_table = self.stored(*partition_cols, name="condensed")
        updated_partitions = state_table.upsert(
            batch_id, self.condense(batch_df).withColumns(partition_cols), merge
        )
        self.stored(*partition_cols).replace_partitions(
            self.derive(
                state_table.read(updated_partitions).drop(*partition_cols)
            ).withColumns(partition_cols)
        )

    def read(self) -> DataFrame:
        return self.stored("bucket", "day").read().drop("bucket", "day")
