"""Profile the archive's contents and reconcile them with the inventory.

`feeds` maps each feed type to its DataFrame. The audits aggregate to one row per partition first, so
window sizes are bounded by the number of calendar days.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    desc,
    explode,
    inline,
    lead,
    lit,
    row_number,
    struct,
    unix_seconds,
    when,
)

from timepoint.catalog.feeds import get_latest_entries
from timepoint.functions.clock import count_days_inclusive, epoch_to_timestamp
from timepoint.functions.naming import encode_feed_key
from timepoint.schemas import PARTITION_KEY

FEED_KEY_COLUMNS = ["feed_type", "feed_base64"]


def union_feed_types(
    feeds: Mapping[str, DataFrame], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to each feed type's DataFrame and union the results with a leading `feed_type` column."""
    results = [
        transform(df).select(lit(feed_type).alias("feed_type"), "*")
        for feed_type, df in feeds.items()
    ]
    return reduce(DataFrame.unionByName, results)


def count_partition_rows(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` of each non-empty partition."""
    return union_feed_types(
        feeds, lambda df: df.groupBy(*PARTITION_KEY).agg(count("*").alias("row_count"))
    )


def describe_partitions(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return each partition's row count, distinct entity count, and first and last snapshot times."""
    return union_feed_types(
        feeds,
        lambda df: df.groupBy(*PARTITION_KEY).agg(
            count("*").alias("row_count"),
            count_distinct("entity_id").alias("entity_count"),
            epoch_to_timestamp(F.min("feed_timestamp")).alias("first_fetch"),
            epoch_to_timestamp(F.max("feed_timestamp")).alias("last_fetch"),
        ),
    )


def get_latest_dates(feeds: Mapping[str, DataFrame], limit: int = 10) -> DataFrame:
    """Return the latest `limit` partition dates for each feed, ranked newest first."""
    recency = row_number().over(
        Window.partitionBy(*FEED_KEY_COLUMNS).orderBy(desc("partition_date"))
    )
    return (
        count_partition_rows(feeds)
        .select(
            *FEED_KEY_COLUMNS, "partition_date", recency.cast("bigint").alias("recency")
        )
        .filter(col("recency") <= limit)
        .orderBy(*FEED_KEY_COLUMNS, "recency")
    )


def audit_feed_keys(
    feeds: Mapping[str, DataFrame], inventory_df: DataFrame
) -> DataFrame:
    """Return each distinct URL and feed key pair per source, and whether the key matches the encoded URL."""
    inventory_keys_df = inventory_df.select(
        col("url").alias("feed_url"), col("base64url").alias("feed_base64")
    )
    pairs_df = union_feed_types(
        {**feeds, "feed_inventory": inventory_keys_df},
        lambda df: df.groupBy("feed_url", "feed_base64").count(),
    )
    return pairs_df.select(
        col("feed_type").alias("source"),
        "feed_url",
        "feed_base64",
        encode_feed_key("feed_url").alias("derived_key"),
        encode_feed_key("feed_url").eqNullSafe(col("feed_base64")).alias("key_matches"),
        col("count").alias("row_count"),
    )


def reconcile_inventory(
    feeds: Mapping[str, DataFrame], inventory_df: DataFrame
) -> DataFrame:
    """Compare each feed's date range and row count with the inventory. `status` reports the first mismatch."""
    expected_df = get_latest_entries(
        inventory_df,
        ["feed_type", "base64url"],
        ["date_min", "date_max", "total_records"],
    )
    expected_df = expected_df.toDF(
        *FEED_KEY_COLUMNS, "stated_date_min", "stated_date_max", "stated_records"
    )
    actual_df = (
        count_partition_rows(feeds)
        .groupBy(*FEED_KEY_COLUMNS)
        .agg(
            F.min("partition_date").alias("actual_date_min"),
            F.max("partition_date").alias("actual_date_max"),
            count("*").alias("actual_days"),
            F.sum("row_count").alias("actual_records"),
        )
    )
    status = (
        when(col("stated_date_min").isNull(), "unlisted")
        .when(col("actual_days") == 0, "no_data")
        .when(col("stated_date_min") != col("actual_date_min"), "dates_differ")
        .when(col("stated_date_max") != col("actual_date_max"), "dates_differ")
        .when(col("stated_records") == col("actual_records"), "match")
        .otherwise("records_differ")
    )
    return (
        expected_df.join(actual_df, FEED_KEY_COLUMNS, "full")
        .fillna(0, ["actual_days", "actual_records"])
        .withColumn("status", status)
    )


def find_coverage_gaps(
    feeds: Mapping[str, DataFrame], inventory_df: DataFrame
) -> DataFrame:
    """Find date ranges that the inventory lists for a feed but that are missing from the archive.

    Gaps are detected between consecutive archived dates, with sentinel dates one day before and one day after
    the expected range. Individual missing dates are never enumerated.
    """
    expected_df = get_latest_entries(
        inventory_df, ["feed_type", "base64url"], ["agency_id", "date_min", "date_max"]
    )
    archived_df = (
        count_partition_rows(feeds)
        .join(expected_df, FEED_KEY_COLUMNS)
        .filter(col("partition_date").between(col("date_min"), col("date_max")))
        .select(*FEED_KEY_COLUMNS, "agency_id", col("partition_date").alias("day"))
    )
    sentinels_df = expected_df.filter(col("date_min") <= col("date_max")).select(
        *FEED_KEY_COLUMNS,
        "agency_id",
        explode(array(date_sub("date_min", 1), date_add("date_max", 1))).alias("day")
    )
    next_day = lead("day").over(Window.partitionBy(*FEED_KEY_COLUMNS).orderBy("day"))
    missing_days = count_days_inclusive("gap_start", "gap_end").alias("missing_days")
    return (
        archived_df.unionByName(sentinels_df)
        .withColumns(
            {"gap_start": date_add("day", 1), "gap_end": date_sub(next_day, 1)}
        )
        .select(*FEED_KEY_COLUMNS, "gap_start", "gap_end", missing_days, "agency_id")
        .filter(col("missing_days") > 0)
    )


def profile_numeric_columns(staged_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the daily row count, non-null count, min and max of each numeric column in the staged feeds.

    Columns are reported under their source names and timestamps as epoch seconds, to expose values that
    overflowed or were lost when their storage type changed.
    """

    def profile_feed(df: DataFrame) -> DataFrame:
        def build_stats(name: str, dtype: str) -> Column:
            value = (unix_seconds(name) if dtype == "timestamp" else col(name)).cast(
                "double"
            )
            return struct(
                lit("timestamp" if name == "vehicle_timestamp" else name).alias(
                    "column_name"
                ),
                count("*").alias("row_count"),
                count(value).alias("value_count"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
            )

        column_stats = [
            build_stats(name, dtype)
            for name, dtype in df.dtypes
            if dtype not in ("string", "date")
        ]
        daily_df = df.groupBy("partition_date").agg(
            array(*column_stats).alias("numbers")
        )
        return daily_df.select("partition_date", inline("numbers"))

    return union_feed_types(staged_feeds, profile_feed)
