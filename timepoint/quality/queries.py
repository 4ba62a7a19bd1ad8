"""Queries that run the data quality reports on an extract's tables."""

from pyspark.sql import DataFrame, SparkSession

from timepoint.functions.clock import epoch_to_timestamp, epochs_to_timestamps
from timepoint.quality import conformance, health
from timepoint.quality.unknown_ids import find_unknown_ids
from timepoint.schemas import PARTITION_KEY
from timepoint.session import scratch_folder
from timepoint.sources.extract import Extract


def quarantine_invalid_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid and invalid positions to separate tables, and return the invalid rows with their failure reasons."""
    output_dir = scratch_folder(spark, "positions")
    positions = Extract(spark, folder).positions
    _, quarantined = conformance.quarantine_invalid_positions(
        positions, f"{output_dir}/accepted", f"{output_dir}/quarantine"
    )
    return quarantined.select(
        *PARTITION_KEY,
        *epochs_to_timestamps("feed_timestamp"),
        "entity_id",
        "vehicle_id",
        epoch_to_timestamp("timestamp").alias("event_timestamp"),
        "reasons",
    )


def location_conformance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each feed's failure rate for each constraint of the vehicle locations standard."""
    return conformance.build_conformance_report(Extract(spark, folder).positions)


def field_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often each feed populates each optional field."""
    return health.field_completeness(Extract(spark, folder).feeds)


def feed_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize duplicates, late-arriving rows and report age per position feed and day."""
    return health.compute_daily_health(Extract(spark, folder).positions)


def feed_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Find feed outages, where the gap between snapshots is far longer than usual."""
    return health.find_snapshot_gaps(Extract(spark, folder).feeds)


def frozen_vehicle_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Find intervals in which a feed kept republishing the same stale vehicle reading."""
    return health.find_stale_reports(Extract(spark, folder).positions)


def unknown_schedule_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find trip, route and stop ids in the realtime feeds that are missing from the schedule."""
    extract = Extract(spark, folder)
    return find_unknown_ids(
        extract.positions,
        extract.trip_updates,
        extract.inventory,
        extract.scheduled_trips,
        extract.stops,
    )
