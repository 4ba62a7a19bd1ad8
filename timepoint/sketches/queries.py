"""Entry points for running approximate queries on an extract."""

from pyspark.sql import DataFrame, SparkSession

from timepoint.session import scratch_folder
from timepoint.sketches import distincts, distributions, mirrors
from timepoint.sources.extract import Extract
from timepoint.sources.tables import replace_table


def approx_rolling_distincts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each feed's rolling seven-day distinct vehicle, trip and report counts from stored daily sketches."""
    sketches = distincts.daily_sketches(Extract(spark, input_dir).positions)
    return distincts.estimate_rolling_distinct_counts(
        replace_table(sketches, scratch_folder(spark, "daily_sketches"))
    )


def approx_delay_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of predicted arrival delays for each route."""
    return distributions.estimate_delay_percentiles(
        Extract(spark, input_dir).trip_updates
    )


def approx_busiest_stops(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the stops with the largest share of position reports."""
    return distributions.find_busiest_stops(Extract(spark, input_dir).positions)


def approx_mirrored_feeds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find feed pairs that contain the same vehicle reports and would be double-counted."""
    return mirrors.find_mirrored_feeds(Extract(spark, input_dir).positions)
