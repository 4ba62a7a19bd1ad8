"""Queries that run the trip update reports on an extract's tables."""

from pyspark.sql import DataFrame, SparkSession

from timepoint.predictions import against_positions, punctuality
from timepoint.sources.extract import Extract


def final_stop_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest prediction for each stop of each trip."""
    return punctuality.get_final_predictions(Extract(spark, folder).trip_updates)


def on_time_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Count early, on-time, late and skipped stops and cancelled trips per route and service day."""
    return punctuality.compute_on_time_performance(Extract(spark, folder).trip_updates)


def worst_delay_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten segments per feed where trips accumulate the most delay."""
    return punctuality.rank_segments_by_delay(Extract(spark, folder).trip_updates)


def prediction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Score arrival predictions against observed arrivals, by agency and horizon."""
    extract = Extract(spark, folder)
    return against_positions.compute_prediction_accuracy(
        extract.trip_updates, extract.positions, extract.inventory
    )


def positions_with_latest_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Join each position to the most recently published delay for its trip."""
    extract = Extract(spark, folder)
    return against_positions.join_latest_delay(
        extract.positions, extract.trip_updates, extract.inventory
    )
