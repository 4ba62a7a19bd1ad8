"""Queries that populate streaming tables by replaying an extract with stream stops and restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from timepoint.catalog.audit import union_feed_types
from timepoint.schemas import FEED_TYPES, PARTITION_KEY
from timepoint.session import scratch_folder, run_concurrently
from timepoint.sources.extract import Extract
from timepoint.streaming import alerts, delays, models, sessions, vehicles
from timepoint.streaming.live import StreamingTable
from timepoint.streaming.replay import replay


def stream_stage_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all three feeds from streams and count the rows and distinct IDs in each partition."""
    extract = Extract(spark, folder)
    staging_path = scratch_folder(spark, "staging")
    staged_feeds = run_concurrently(
        spark,
        lambda feed_type: replay(
            extract, models.StagedFeed(spark, f"{staging_path}/{feed_type}", feed_type)
        ),
        FEED_TYPES,
    )
    return union_feed_types(
        dict(zip(FEED_TYPES, staged_feeds)),
        lambda df: df.groupBy(*PARTITION_KEY).agg(
            count("*").alias("row_count"),
            count_distinct("_uuid").alias("id_count"),
            F.max("feed_timestamp").alias("last_fetch"),
        ),
    )


def stream_feed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily feed summary incrementally from the positions stream."""
    return _replay(spark, folder, models.FeedSummary)


def stream_vehicle_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate hourly vehicle activity incrementally from the positions stream."""
    return _replay(spark, folder, models.VehicleActivity)


def stream_latest_vehicle_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vehicle's last known position."""
    return _replay(spark, folder, vehicles.LatestVehicleState)


def stream_vehicle_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vehicle's continuous tracking sessions."""
    return _replay(spark, folder, sessions.VehicleSessions)


def stream_position_delay_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join vehicle reports at stops to the delays published for the same trip within a time tolerance."""
    return _replay(
        spark, folder, delays.DelaysAtStops, inventory=Extract(spark, folder).inventory
    )


def stream_late_trip_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intervals in which a trip ran more than five minutes late."""
    return _replay(spark, folder, delays.LateTripEpisodes)


def stream_alert_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return each alert's current status and its withdrawal time, if any."""
    return _replay(spark, folder, alerts.AlertBoard)


def _replay(
    spark: SparkSession,
    folder: str,
    table_cls: type[StreamingTable],
    **inputs: DataFrame,
) -> DataFrame:
    return replay(
        Extract(spark, folder),
        table_cls(spark, scratch_folder(spark, "live"), **inputs),
    )
