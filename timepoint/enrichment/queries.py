"""Queries that build enriched locations from an extract's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.catalog.feeds import with_agency
from timepoint.functions.clock import epoch_to_timestamp
from timepoint.schemas import VEHICLE_KEY
from timepoint.session import scratch_folder
from timepoint.sources.extract import Extract
from timepoint.sources.tables import replace_table


def _publish(reports: DataFrame, *columns: str) -> DataFrame:
    return reports.withColumnRenamed("trip_id", "trip_id_performed").select(
        *VEHICLE_KEY,
        epoch_to_timestamp("timestamp").alias("event_timestamp"),
        "agency_id",
        *columns
    )
