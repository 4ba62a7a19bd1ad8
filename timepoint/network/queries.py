"""Network analysis queries over an extract's timetable."""

from pyspark.sql import DataFrame, SparkSession

from timepoint.network import journeys
from timepoint.sources.extract import Extract


def hub_ride_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shortest in-vehicle time from each agency's busiest stop to every reachable stop."""
    return journeys.compute_shortest_ride_times(Extract(spark, folder).stop_times)


def earliest_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest arrival at each stop per service day, starting from the hub at 07:00."""
    extract = Extract(spark, folder)
    return journeys.earliest_arrivals(extract.stop_times, extract.scheduled_trips)
