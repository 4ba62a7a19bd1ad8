"""Exact percentiles, computed without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from timepoint.operators.scan import group_aggregate, running_aggregate, scan


def ranked_histogram(df: DataFrame, keys: Sequence[str], seconds_col: str) -> DataFrame:
    """Return one row per group and distinct non-null duration, to be aggregated with `percentile`.

    `frequency` is the value's row count, `rank` the inclusive cumulative count, and `total` the group's row count.
    """
    histogram = (
        df.filter(col(seconds_col).isNotNull())
        .groupBy(*keys, seconds_col)
        .agg(count("*").alias("frequency"))
    )
    window_aggs = {
        "rank": running_aggregate(F.sum, "frequency"),
        "total": group_aggregate(F.sum, "frequency"),
    }
    return scan(histogram, keys, [seconds_col], window_aggs)


def percentile(seconds_col: str, percent: int) -> Column:
    """Aggregate a ranked histogram to the value at ascending rank ceil(percent * total / 100)."""
    return F.min(when(col("rank") * 100 >= col("total") * percent, col(seconds_col)))
