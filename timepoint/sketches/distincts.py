"""Approximate distinct counts over rolling date windows, using stored sketches for each feed and day.

Theta sketches retain the smallest hashes of a set. Unlike HyperLogLog, their estimates are independent of
row order and exact for small sets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from timepoint.functions.filters import all_not_null
from timepoint.schemas import PARTITION_KEY

# 2^13 hashes: at most 64 KiB per sketch, and a standard error of 1.1%.
SKETCH_BITS = 13

_DISTINCT_KEYS = {
    "vehicles": ("vehicle_id",),
    "trips": ("trip_id",),
    "reports": ("timestamp", "vehicle_id"),
}


def daily_sketches(positions: DataFrame) -> DataFrame:
    """Compute the row count and theta sketches of vehicles, trips and reports for each partition."""
    sketch_exprs = [
        theta_sketch_agg(
            when(all_not_null(*columns), xxhash64(*columns)), SKETCH_BITS
        ).alias(name)
        for name, columns in _DISTINCT_KEYS.items()
    ]
    return positions.groupBy(*PARTITION_KEY).agg(
        count("*").alias("records"), *sketch_exprs
    )


def estimate_rolling_distinct_counts(
    sketches: DataFrame, window_days: int = 7
) -> DataFrame:
    """Merge `daily_sketches` into totals for each feed and date over the trailing `window_days` calendar days."""
    date_col = col("partition_date")
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, SKETCH_BITS)).alias(
            f"{name}_estimate"
        )
        for name in _DISTINCT_KEYS
    ]
    return (
        sketches.withColumn(
            "window_end",
            explode(sequence(date_col, date_add(date_col, window_days - 1))),
        )
        .groupBy("feed_base64", "window_end")
        .agg(
            F.max(date_col).alias("partition_date"),
            F.sum("records").alias("total_records"),
            *estimates,
        )
        .filter(date_col == col("window_end"))
        .drop("window_end")
    )
