"""Staging models that cast and rename source columns. No rows are dropped, cleaned or deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import try_divide

from timepoint.functions.clock import count_days_inclusive, epoch_to_timestamp
from timepoint.schemas import EPOCH_COLUMNS, INVENTORY_COLUMNS, VEHICLE_POSITIONS


def stage_feed(df: DataFrame, feed_type: str) -> DataFrame:
    """Convert a batch or streaming feed's epochs to timestamps and rename `timestamp` to `vehicle_timestamp`."""
    typed = df.withColumns(
        {name: epoch_to_timestamp(name) for name in EPOCH_COLUMNS[feed_type]}
    )
    return typed.withColumnRenamed("timestamp", "vehicle_timestamp")


def stage_positions(positions: DataFrame) -> DataFrame:
    """Stage vehicle positions as input to the location models and marts."""
    return stage_feed(positions, VEHICLE_POSITIONS)


def stage_inventory(inventory: DataFrame) -> DataFrame:
    """Stage the inventory, adding days of coverage and average bytes per day (null if coverage is zero days)."""
    days = count_days_inclusive("date_min", "date_max")
    return inventory.select(
        *INVENTORY_COLUMNS,
        days.alias("days_available"),
        try_divide("total_bytes", days).alias("avg_bytes_per_day"),
    ).withColumnsRenamed({"url": "feed_url", "base64url": "feed_base64"})
