"""Process a queue of agency sync requests that share one destination archive."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode_outer, struct, when

from timepoint.catalog.requests import (
    estimate_sizes,
    feed_label,
    in_report_order,
    selected_feeds,
)
from timepoint.functions.clock import date_range, count_days_inclusive
from timepoint.operators.joins import join_lookup
from timepoint.session import materialize
from timepoint.sync.copier import sync_partitions
from timepoint.sync.manifest import (
    DOWNLOADED,
    REQUESTED_FEED,
    SKIPPED,
    STATUSES,
    WANTED,
    wanted_partitions,
)
from timepoint.sync.transports import Source

EstimateCallback = Callable[[DataFrame], object]

METRIC_COLUMNS = ("estimated_bytes", *STATUSES, "rows_copied")


def process_requests(
    source: Source,
    requests: DataFrame,
    inventory: DataFrame,
    destination: str,
    on_estimate: EstimateCallback,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Sync each requested partition once and return the report from `summarize_request_outcomes`.

    Before any data is copied, `on_estimate` is called with the size estimates per request and feed, plus totals.
    """
    on_estimate(estimate_sizes(requests, inventory))
    feeds = materialize(selected_feeds(requests, inventory))
    return summarize_request_outcomes(
        feeds, sync_partitions(wanted_partitions(feeds), source, destination, listing)
    )


def summarize_request_outcomes(
    requested_feeds: DataFrame, sync_report: DataFrame
) -> DataFrame:
    """Summarize each request's size estimate and sync results by system and feed type, with request totals.

    Each download is attributed to the first request and feed that include the partition, as if they had been
    processed sequentially. All later ones count the partition as skipped.
    """
    request_order = struct("request_id", feed_label(), "system_id", "feed_type")
    estimated_bytes = col("bytes_per_day") * count_days_inclusive(
        "start_date", "end_date"
    )
    requested_partitions = requested_feeds.withColumns(
        {"turn": request_order, "estimated_bytes": estimated_bytes}
    ).withColumn("partition_date", explode_outer(date_range("start_date", "end_date")))
    partition_results = (
        requested_partitions.groupBy(*WANTED)
        .agg(F.min("turn").alias("first_turn"))
        .join(sync_report.drop("path"), list(WANTED))
    )
    already_downloaded = (col("status") == DOWNLOADED) & (
        col("turn") != col("first_turn")
    )
    request_window = Window.partitionBy("request_id")
    return in_report_order(
        join_lookup(
            requested_partitions, materialize(partition_results), WANTED, "left"
        )
        .withColumn(
            "status", when(already_downloaded, SKIPPED).otherwise(col("status"))
        )
        .groupBy(*REQUESTED_FEED, "estimated_bytes")
        .agg(
            *[count_if(col("status") == status).alias(status) for status in STATUSES],
            F.sum(
                when(col("status") == DOWNLOADED, col("rows_copied")).otherwise(0)
            ).alias("rows_copied"),
        )
        .withColumns(
            {
                f"total_{name}": F.sum(name).over(request_window)
                for name in METRIC_COLUMNS
            }
        )
    )
