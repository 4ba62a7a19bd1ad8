"""Entry points for running the operations reports on an extract."""

from pyspark.sql import DataFrame, SparkSession

from timepoint.operations import activity, passages, scheduling, waits
from timepoint.sources.extract import Extract


def agency_activity_rollup(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Roll up position activity by system and day, system, agency and overall, with exact distinct counts."""
    extract = Extract(spark, extract_dir)
    return activity.build_activity_rollup(extract.positions, extract.inventory)


def interpolate_stop_passages(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Interpolate when each trip passed its scheduled stops from the positions before and after each stop."""
    extract = Extract(spark, extract_dir)
    return passages.compute_stop_passages(
        extract.positions, extract.inventory, extract.stop_times, extract.stops
    )


def route_bunching(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Report bunching and expected rider wait time per route and direction."""
    return waits.compute_route_bunching(Extract(spark, extract_dir).positions)


def transfer_waits(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Report wait times for transfers between routes at each stop."""
    return waits.compute_transfer_waits(Extract(spark, extract_dir).positions)
