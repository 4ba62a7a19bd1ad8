"""Queries that run the maintenance jobs on an extract's tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from timepoint.incremental.ledger import Delivery
from timepoint.incremental.repeats import deduplicate_partitions
from timepoint.incremental.summary import FeedSummaryTable
from timepoint.schemas import TRIP_UPDATES, VEHICLE_POSITIONS
from timepoint.session import scratch_folder
from timepoint.sources.extract import Extract


def refresh_feed_summary(
    spark: SparkSession, folder: str, cutoff_date: dt.date = dt.date(2026, 3, 8)
) -> DataFrame:
    """Build the feed summary from partitions before `cutoff_date`, then refresh it incrementally with the rest."""
    extract = Extract(spark, folder)
    table = FeedSummaryTable(spark, scratch_folder(spark, "feed_summary"))
    if extract.is_archived(VEHICLE_POSITIONS):
        delivery = Delivery.of_archive(spark, folder, VEHICLE_POSITIONS)
    else:
        delivery = Delivery.of_rows(extract.positions)
    table.refresh(
        Delivery(
            delivery.partitions.filter(col("partition_date") < cutoff_date),
            delivery.read,
        )
    )
    return table.changes(table.refresh(delivery))


def deduplicate_archived_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the trip updates, then remove exact duplicates in place."""
    return deduplicate_partitions(
        spark, Extract(spark, folder).as_archive([TRIP_UPDATES]), TRIP_UPDATES
    )
