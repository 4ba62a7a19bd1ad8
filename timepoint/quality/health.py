"""Feed-level health metrics: field completeness, freshness and outages."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    inline,
    lit,
    struct,
    trim,
    unix_date,
    when,
)

from timepoint.catalog.audit import FEED_KEY_COLUMNS, union_feed_types
from timepoint.functions.clock import SECONDS_PER_DAY, epoch_to_timestamp
from timepoint.functions.filters import all_positive, all_not_null
from timepoint.operators.joins import join_lookup
from timepoint.operators.percentiles import percentile, ranked_histogram
from timepoint.operators.scan import previous, scan
from timepoint.operators.spells import collapse_state_intervals
from timepoint.schemas import PARTITION_KEY, VEHICLE_KEY
from timepoint.session import materialize


def field_completeness(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the share of values that are neither null nor blank, per feed and field."""

    def profile_column(name: str, dtype: str) -> Column:
        blank_count = (
            count_if(trim(name) == "") if dtype == "string" else lit(0).cast("bigint")
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("total_rows"),
            (count("*") - count(name)).alias("null_rows"),
            blank_count.alias("blank_rows"),
        )

    def profile_feeds(df: DataFrame) -> DataFrame:
        column_profiles = [
            profile_column(*field) for field in df.drop(*PARTITION_KEY).dtypes
        ]
        feed_profiles = df.groupBy("feed_base64").agg(
            array(*column_profiles).alias("fields")
        )
        return feed_profiles.select("feed_base64", inline("fields"))

    populated_count = col("total_rows") - col("null_rows") - col("blank_rows")
    return union_feed_types(feeds, profile_feeds).withColumn(
        "filled_share", populated_count / col("total_rows")
    )


def compute_daily_health(positions: DataFrame) -> DataFrame:
    """Compute each partition's duplicate rate, late-arriving row count and report age at fetch time."""
    fetched_at = when(all_positive("feed_timestamp"), col("feed_timestamp"))
    age = fetched_at - when(all_positive("timestamp"), col("timestamp"))
    positions_with_age = positions.filter(all_not_null(*PARTITION_KEY)).withColumn(
        "age", age
    )
    counts = positions_with_age.groupBy(*PARTITION_KEY).agg(
        count("*").alias("total_rows"),
        count_distinct(fetched_at).alias("snapshots"),
        count_if(
            floor(fetched_at / SECONDS_PER_DAY) < unix_date("partition_date")
        ).alias("late_filed_rows"),
        count_if(col("age") < 0).alias("future_rows"),
    )
    distinct_counts = (
        positions.select(*PARTITION_KEY, "timestamp", "vehicle_id")
        .distinct()
        .groupBy(*PARTITION_KEY)
        .count()
    )
    age_percentiles = (
        ranked_histogram(positions_with_age, PARTITION_KEY, "age")
        .groupBy(*PARTITION_KEY)
        .agg(
            percentile("age", 50).alias("median_age_s"),
            percentile("age", 95).alias("p95_age_s"),
        )
    )
    return (
        counts.join(distinct_counts, list(PARTITION_KEY))
        .join(age_percentiles, list(PARTITION_KEY), "left")
        .select(
            "feed_base64",
            "partition_date",
            "total_rows",
            "snapshots",
            ((col("total_rows") - col("count")) / col("total_rows")).alias(
                "duplicate_share"
            ),
            "late_filed_rows",
            "future_rows",
            "median_age_s",
            "p95_age_s",
        )
    )


def find_snapshot_gaps(feeds: Mapping[str, DataFrame], factor: int = 5) -> DataFrame:
    """Find gaps between consecutive snapshots that exceed `factor` times the feed's median gap."""
    snapshots = union_feed_types(
        feeds,
        lambda df: df.filter(all_positive("feed_timestamp")).select(
            "feed_base64", "feed_timestamp"
        ),
    ).distinct()
    gaps = materialize(
        scan(
            snapshots,
            FEED_KEY_COLUMNS,
            ["feed_timestamp"],
            {"previous_at": previous("feed_timestamp")},
        ).withColumn("gap_s", col("feed_timestamp") - col("previous_at"))
    )
    median_gaps = (
        ranked_histogram(gaps, FEED_KEY_COLUMNS, "gap_s")
        .groupBy(*FEED_KEY_COLUMNS)
        .agg(percentile("gap_s", 50).alias("usual_gap_s"))
    )
    return (
        join_lookup(gaps, materialize(median_gaps), FEED_KEY_COLUMNS)
        .filter(col("gap_s") > factor * col("usual_gap_s"))
        .select(
            *FEED_KEY_COLUMNS,
            epoch_to_timestamp("previous_at").alias("silent_from"),
            epoch_to_timestamp("feed_timestamp").alias("silent_until"),
            "gap_s",
            "usual_gap_s",
        )
    )


def find_stale_reports(
    positions: DataFrame, min_snapshots: int = 3, min_seconds: int = 300
) -> DataFrame:
    """Find intervals in which a feed kept republishing the same stale vehicle reading."""
    snapshots = (
        positions.filter(
            all_not_null("vehicle_id") & all_positive("timestamp", "feed_timestamp")
        )
        .groupBy("feed_timestamp", *VEHICLE_KEY)
        .agg(F.max("timestamp").alias("reading"))
    )
    return (
        collapse_state_intervals(snapshots, VEHICLE_KEY, "feed_timestamp", ["reading"])
        .filter(
            (col("length") >= min_snapshots)
            & (col("last_at") - col("first_at") >= min_seconds)
        )
        .select(
            *VEHICLE_KEY,
            epoch_to_timestamp("first_at").alias("frozen_from"),
            epoch_to_timestamp("last_at").alias("frozen_until"),
            epoch_to_timestamp("reading").alias("reading_time"),
            col("length").alias("snapshot_count"),
        )
    )
