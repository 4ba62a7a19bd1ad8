"""Ledger that tracks which archive partitions a table has already ingested."""

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from timepoint.schemas import PARTITION_KEY
from timepoint.session import qualify_path
from timepoint.sources.archive import only_partitions, read_feed
from timepoint.sources.listing import list_partitions
from timepoint.sources.tables import PartitionedTable


@dataclass(frozen=True)
class Delivery:
    """The `partitions` available for ingestion, and a `read` function that loads the rows for a subset of them."""

    partitions: DataFrame
    read: Callable[[DataFrame], DataFrame]

    @classmethod
    def of_rows(cls, df: DataFrame) -> "Delivery":
        """Create a delivery from a DataFrame of feed rows. Discovering its partitions requires a scan."""
        return cls(df.select(*PARTITION_KEY).distinct(), partial(only_partitions, df))

    @classmethod
    def of_archive(
        cls,
        spark: SparkSession,
        archive: str,
        feed_type: str,
        since: dt.date = dt.date.min,
    ) -> "Delivery":
        """Create a delivery from an archive listing. Reads are pruned to the requested partitions' date range."""

        def read_partitions(requested: DataFrame) -> DataFrame:
            date_bounds = requested.agg(
                F.min("partition_date"), F.max("partition_date")
            ).first()
            return only_partitions(
                read_feed(spark, archive, feed_type, *date_bounds, row_ids=True),
                requested,
            )

        partitions = list_partitions(
            f"{qualify_path(spark, archive)}/{feed_type}", since
        )
        columns = [
            [partition.day for partition in partitions],
            [partition.feed_base64 for partition in partitions],
        ]
        schema = pa.schema(zip(PARTITION_KEY, (pa.date32(), pa.string())))
        return cls(
            spark.createDataFrame(pa.table(columns, schema=schema)), read_partitions
        )


@dataclass(frozen=True)
class Batch:
    """Feed rows that a table has not yet ingested, and the batch number to use when upserting them."""

    number: int
    rows: DataFrame


def claim_new_partitions(
    table: PartitionedTable, source: DataFrame | Delivery
) -> Batch | None:
    """Claim the `source` partitions that `table` hasn't ingested. Return them as a batch, or None if none are new.

    Partitions are immutable and delivered in full, so partition keys are enough to detect a redelivery. A ledger
    entry takes effect only once the table has applied the batch. A claim orphaned by a crash is ignored, and
    its batch number is never reused.
    """
    table.recover()
    delivery = source if isinstance(source, Delivery) else Delivery.of_rows(source)
    ledger = PartitionedTable(
        table.spark, f"{table.path}/_ledger/partitions", ["batch"]
    )
    batch_id = 1 + max(
        (int(name.removeprefix("batch=")) for name in ledger.partitions()), default=0
    )
    incoming = delivery.partitions.withColumn("batch", lit(batch_id))
    ledger.declare(incoming.schema)
    ingested = ledger.read(
        f"batch={applied_id}" for applied_id in table.applied_batches()
    )
    ledger.replace_partitions(incoming.join(ingested, list(PARTITION_KEY), "left_anti"))
    batch_dir = f"batch={batch_id}"
    return (
        Batch(batch_id, delivery.read(ledger.read([batch_dir])))
        if batch_dir in ledger.partitions()
        else None
    )
