"""Entry points to sync an agency, sync one feed, or sync a full day and build its models."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, when

from timepoint.catalog import requests
from timepoint.catalog.audit import FEED_KEY_COLUMNS, count_partition_rows
from timepoint.catalog.feeds import get_latest_entries
from timepoint.operators.joins import join_lookup
from timepoint.plans.locations import drop_duplicates, location_pings
from timepoint.plans.staging import stage_feed
from timepoint.schemas import (
    FEED_TYPES,
    SERVICE_ALERTS,
    TABLE_COLUMNS,
    TRIP_UPDATES,
    VEHICLE_POSITIONS,
)
from timepoint.sources.archive import read_feed
from timepoint.sync.copier import sync_partitions
from timepoint.sync.manifest import wanted_partitions
from timepoint.sync.transports import Source

DEFAULT_DESTINATION = "data"

_ROW_COUNT_COLUMNS = {
    VEHICLE_POSITIONS: "position_rows",
    TRIP_UPDATES: "trip_update_rows",
    SERVICE_ALERTS: "alert_rows",
}

log = logging.getLogger(__name__)


class RefusedRequest(ValueError):
    """Raised when a sync request fails validation, before any data is copied."""


def sync_agency(
    source: Source,
    inventory: DataFrame,
    selector: str | None = None,
    day: dt.date | None = None,
    all_dates: bool = False,
    destination: str = DEFAULT_DESTINATION,
) -> DataFrame:
    """Sync every feed of an `agency` or `agency/system` for one day or for all available dates.

    The defaults fetch a small sample: the latest available day of the inventory's first agency.
    """
    request = build_agency_request(inventory, selector, day, all_dates)
    log_estimates(requests.estimate_sizes(request, inventory))
    return sync_partitions(
        wanted_partitions(requests.selected_feeds(request, inventory)),
        source,
        destination,
    )


def build_agency_request(
    inventory: DataFrame, selector: str | None, day: dt.date | None, all_dates: bool
) -> DataFrame:
    """Validate the `sync_agency` arguments and return them as a single-row request DataFrame."""
    if day and all_dates:
        raise RefusedRequest("Give either a day or all dates, not both.")
    if selector is None:
        selector = inventory.agg(min_by("agency_id", "entry_no")).first()[0] or ""
    request = _build_request(
        inventory.sparkSession,
        request_id=1,
        selector=selector,
        start_date=day,
        end_date=day,
    )
    validation = requests.validate_requests(request, inventory).first()
    if validation.status != requests.OK:
        choices = f" Choose from: {validation.choices}" if validation.choices else ""
        raise RefusedRequest(f"Cannot copy {selector!r}: {validation.status}.{choices}")

    dates = requests.resolve_dates(request, inventory).first()
    if not day and not all_dates:
        request = request.withColumn("start_date", lit(dates.end_date))
    if dates.outside_coverage:
        log.warning(
            "%s is covered only from %s to %s.",
            selector,
            dates.coverage_start,
            dates.coverage_end,
        )
    return request


def log_estimates(estimates: DataFrame) -> None:
    """Log the per-feed and total size estimates for a single request."""
    feeds = estimates.select(
        requests.feed_label(), "size_label", "request_label"
    ).collect()
    for label, size, _ in feeds:
        log.info("%s: about %s", label, size)
    log.info("Copying about %s in all.", feeds[0].request_label)


def sync_feed(
    spark: SparkSession,
    source: Source,
    feed_type: str | None,
    start_date: dt.date | None,
    end_date: dt.date | None,
    feed_url: str | None = None,
    feed_base64: str | None = None,
    destination: str = DEFAULT_DESTINATION,
) -> DataFrame:
    """Sync one feed over an inclusive date range. Pass exactly one of `feed_url` and `feed_base64`."""
    request = _build_request(
        spark,
        feed_type=feed_type,
        feed_url=feed_url,
        feed_base64=feed_base64,
        start_date=start_date,
        end_date=end_date,
    )
    (status,) = request.select(requests.explicit_status()).first()
    if status != requests.OK:
        raise RefusedRequest(f"Cannot copy the feed: {status}.")
    return sync_partitions(
        wanted_partitions(requests.explicit_feeds(request)), source, destination
    )


def sync_and_build_day(
    source: Source, inventory: DataFrame, day: dt.date, archive_path: str
) -> DataFrame:
    """Sync one day of every current feed, build the models from it, and return feed and row counts per agency."""
    current_feeds = get_latest_entries(
        inventory, ["agency_id", "system_id", "feed_type"], ["base64url"]
    )
    agency_feeds = current_feeds.select("agency_id", *FEED_KEY_COLUMNS).distinct()
    sync_partitions(
        current_feeds.select(
            *FEED_KEY_COLUMNS, lit(day).alias("partition_date")
        ).distinct(),
        source,
        archive_path,
    )

    spark = inventory.sparkSession
    staged_feeds = {
        feed_type: stage_feed(
            read_feed(spark, archive_path, feed_type, day, day, row_ids=True), feed_type
        )
        for feed_type in FEED_TYPES
    }
    sync_counts = (
        agency_feeds.join(count_partition_rows(staged_feeds), FEED_KEY_COLUMNS, "left")
        .groupBy("agency_id")
        .agg(
            count("*").alias("feeds_wanted"),
            count("row_count").alias("feeds_landed"),
            *[
                F.sum(when(col("feed_type") == feed_type, col("row_count"))).alias(name)
                for feed_type, name in _ROW_COUNT_COLUMNS.items()
            ],
        )
    )
    agency_lookup = agency_feeds.filter(col("feed_type") == VEHICLE_POSITIONS).drop(
        "feed_type"
    )
    pings = location_pings(
        join_lookup(staged_feeds[VEHICLE_POSITIONS], agency_lookup, ["feed_base64"]),
        keep=["agency_id"],
    )
    location_counts = (
        drop_duplicates(pings, within=["agency_id"])
        .groupBy("agency_id")
        .agg(count("*").alias("location_rows"))
    )
    return sync_counts.join(location_counts, "agency_id", "left").fillna(0)


def _build_request(spark: SparkSession, **values: object) -> DataFrame:
    """Build a single-row `feed_requests` DataFrame so that direct calls follow the same rules as request tables."""
    columns = TABLE_COLUMNS["feed_requests"].items()
    return spark.range(1, numPartitions=1).select(
        *[
            lit(values.get(name)).cast(data_type).alias(name)
            for name, data_type in columns
        ]
    )
