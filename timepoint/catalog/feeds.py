"""Agency, system and feed lookups derived from the inventory.

The inventory is append-only, so a feed may have multiple entries. Names come from the first entry and feed
details from the latest, while coverage spans all entries. A null system_id is the agency's unnamed system.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    grouping,
    lit,
    max_by,
    min_by,
    nullif,
    struct,
    when,
)

from timepoint.functions.clock import DEFAULT_TIMEZONE, valid_timezone_or_null
from timepoint.operators.joins import join_lookup


def get_latest_entries(
    inventory_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `columns` from the latest entry for each value of `keys`, renaming `base64url` to `feed_base64`."""
    latest_values = [max_by(name, "entry_no").alias(name) for name in columns]
    return (
        inventory_df.groupBy(*keys)
        .agg(*latest_values)
        .withColumnRenamed("base64url", "feed_base64")
    )


def with_agency(
    df: DataFrame,
    inventory_df: DataFrame,
    columns: Sequence[str] = ("agency_id",),
    how: str = "inner",
) -> DataFrame:
    """Join agency columns on the feed key. By default, rows whose feed is not in the inventory are dropped."""
    return join_lookup(
        df,
        get_latest_entries(inventory_df, ["base64url"], columns),
        ["feed_base64"],
        how,
    )


def with_timezone(df: DataFrame, timezones_df: DataFrame) -> DataFrame:
    """Add the `timezone` of each row's agency, falling back to the default if it is missing or invalid."""
    lookup_df = timezones_df.select(
        "agency_id", valid_timezone_or_null(col("agency_timezone")).alias("timezone")
    )
    return join_lookup(df, lookup_df, ["agency_id"], "left").fillna(
        {"timezone": DEFAULT_TIMEZONE}
    )


def get_current_feeds(inventory_df: DataFrame) -> DataFrame:
    """Return the current feed for each agency, system and feed type, with its system's name and coverage."""
    latest_columns = ("url", "base64url", "date_min", "date_max")
    feeds_df = inventory_df.groupBy("agency_id", "system_id", "feed_type").agg(
        F.max("entry_no").alias("entry_no"),
        *[max_by(name, "entry_no").alias(name) for name in latest_columns],
        (count("*") - 1).alias("replaced_entries"),
        F.min(struct("entry_no", "agency_name", "system_name")).alias("first_entry"),
        F.min("date_min").alias("first_day"),
        F.max("date_max").alias("last_day"),
    )
    agency_window = Window.partitionBy("agency_id")
    system_window = Window.partitionBy("agency_id", "system_id")
    return (
        feeds_df.withColumns(
            {
                "agency_name": F.min("first_entry").over(agency_window)["agency_name"],
                "system_name": F.min("first_entry").over(system_window)["system_name"],
                "system_date_min": F.min("first_day").over(system_window),
                "system_date_max": F.max("last_day").over(system_window),
                "system_feed_count": count("*").over(system_window),
            }
        )
        .withColumnsRenamed({"url": "feed_url", "base64url": "feed_base64"})
        .drop("first_entry", "first_day", "last_day")
    )


def list_agencies(inventory_df: DataFrame) -> DataFrame:
    """List each agency followed by its named systems, with their selectors, feed counts and date coverage."""
    grouping_sets = [["agency_id"], ["agency_id", "system_id"]]
    summary_df = inventory_df.groupingSets(grouping_sets, "agency_id", "system_id").agg(
        (grouping("system_id") == 1).alias("is_agency"),
        min_by("agency_name", "entry_no").alias("agency_name"),
        min_by("system_name", "entry_no").alias("system_name"),
        count_distinct(struct("system_id", "feed_type")).alias("feed_count"),
        F.min("date_min").alias("date_min"),
        F.max("date_max").alias("date_max"),
    )
    system_name = coalesce(nullif("system_name", lit("")), "system_id")
    return (
        summary_df.filter(col("is_agency") | col("system_id").isNotNull())
        .select(
            "agency_id",
            "system_id",
            concat_ws("/", "agency_id", "system_id").alias("selector"),
            when(col("is_agency"), col("agency_name"))
            .otherwise(system_name)
            .alias("name"),
            "feed_count",
            "date_min",
            "date_max",
        )
        .orderBy("agency_id", asc_nulls_first("system_id"))
    )
