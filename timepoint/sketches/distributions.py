"""Distribution tails: delay percentiles and the most frequently reported stops in the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from timepoint.functions.filters import all_not_null

PERCENTILES = (50, 90, 99)

# The rank error of an approximate percentile is at most the group size divided by this value.
_RANK_ACCURACY = 1000


def estimate_delay_percentiles(trip_updates: DataFrame) -> DataFrame:
    """Compute the range and approximate percentiles of predicted arrival delays for each route."""
    estimates = percentile_approx(
        "arrival_delay", [percent / 100 for percent in PERCENTILES], _RANK_ACCURACY
    )
    return (
        trip_updates.filter(all_not_null("arrival_delay"))
        .groupBy("feed_base64", "route_id")
        .agg(
            count("*").alias("delay_count"),
            F.min("arrival_delay").alias("min_delay"),
            F.max("arrival_delay").alias("max_delay"),
            *[
                estimates[index].alias(f"p{percent}_delay")
                for index, percent in enumerate(PERCENTILES)
            ],
        )
    )


def find_busiest_stops(
    positions: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Return the stops that account for at least 1 / `share_denominator` of all reports with a stop ID.

    Each task only tracks stops from the few feeds it reads, so exact counts use no more memory than a
    heavy-hitter sketch would. The result is therefore exact.
    """
    stop_counts = (
        positions.filter(all_not_null("stop_id"))
        .groupBy("feed_base64", "stop_id")
        .agg(count("*").alias("estimated_rows"))
    )
    return stop_counts.withColumn(
        "total_rows", stop_counts.agg(F.sum("estimated_rows")).scalar()
    ).filter(col("estimated_rows") * share_denominator >= col("total_rows"))
