"""Queries that run the models on an extract's tables."""

from pyspark.sql import DataFrame, SparkSession

from timepoint.plans import build, marts
from timepoint.plans.data_tests import run_data_tests
from timepoint.plans.staging import stage_feed, stage_inventory, stage_positions
from timepoint.schemas import SERVICE_ALERTS, TRIP_UPDATES, VEHICLE_POSITIONS
from timepoint.session import scratch_folder
from timepoint.sources.archive import read_feed
from timepoint.sources.extract import Extract
from timepoint.sources.inventory import read_inventory
from timepoint.sources.tables import replace_table


def build_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """Build and describe all nine models. Flat tables are first converted to the archive layout."""
    extract = Extract(spark, folder)
    warehouse = scratch_folder(spark, "warehouse")
    build.build_models(spark, extract.archive(), extract.as_inventory_json(), warehouse)
    return build.describe_models(spark)


def stg_vehicle_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Stage archived vehicle positions with typed columns and a unique row id."""
    return _stage_through_archive(spark, folder, VEHICLE_POSITIONS)


def stg_trip_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Stage archived stop-time updates with typed columns and a unique row id."""
    return _stage_through_archive(spark, folder, TRIP_UPDATES)


def stg_service_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stage archived alerts, one row per informed entity, with typed columns and a unique row id."""
    return _stage_through_archive(spark, folder, SERVICE_ALERTS)


def stg_available_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the JSON inventory as a table, adding days available and bytes per day."""
    inventory = read_inventory(spark, Extract(spark, folder).as_inventory_json())
    return replace_table(
        stage_inventory(inventory), scratch_folder(spark, build.INVENTORY_MODEL)
    )


def feed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each position feed by day."""
    return marts.feed_summary(stage_positions(Extract(spark, folder).positions))


def vehicle_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize activity per vehicle, route and hour."""
    return marts.vehicle_activity(stage_positions(Extract(spark, folder).positions))


def _stage_through_archive(
    spark: SparkSession, folder: str, feed_type: str
) -> DataFrame:
    archive = Extract(spark, folder).archive([feed_type])
    return stage_feed(read_feed(spark, archive, feed_type, row_ids=True), feed_type)
