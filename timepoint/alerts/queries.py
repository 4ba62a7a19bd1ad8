"""Alert report queries over the tables of an extract."""

from pyspark.sql import DataFrame, SparkSession

from timepoint.alerts import disruptions, history
from timepoint.sources.extract import Extract


def alert_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of each alert, with one row per version."""
    return history.alert_versions(Extract(spark, folder).alerts)


def route_disruption_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the continuous periods in which each route had at least one active alert."""
    return disruptions.merge_alert_periods(Extract(spark, folder).alerts)


def alert_delay_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a route's mean delay during and outside each alert's active period."""
    extract = Extract(spark, folder)
    return disruptions.compute_delay_impact(
        extract.alerts, extract.trip_updates, extract.inventory
    )
