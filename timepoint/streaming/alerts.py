"""Streaming table of service alert statuses."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, least, lit, struct, unix_seconds, when
from pyspark.sql.streaming import DataStreamWriter

from timepoint.alerts.history import ALERT_KEY, filter_valid_alerts
from timepoint.functions.clock import epoch_to_timestamp, to_utc_date
from timepoint.functions.filters import all_not_null
from timepoint.operators.scan import following, scan
from timepoint.schemas import SERVICE_ALERTS
from timepoint.sources.tables import PartitionedTable, add_distinct
from timepoint.streaming.live import StreamingTable
from timepoint.streaming.spans import (
    OPEN_END,
    day_number,
    days_of,
    span_name,
    find_overlapping_partitions,
)

# Active alerts span all days, because a snapshot from any day may withdraw them.
_ACTIVE_SPAN = f"0_{OPEN_END}"


class AlertBoard(StreamingTable):
    """Streaming table that tracks whether each alert is active or withdrawn.

    Feeds have no withdrawal event: an alert is withdrawn at the first snapshot of its feed that omits it. All
    snapshot timestamps are therefore stored, and each batch reads them from its earliest day onward. Withdrawn
    alerts are partitioned separately from active ones, by the day range from last observation to withdrawal.
    They are rewritten only if they reappear or if a late-arriving snapshot falls within that range.
    """

    feed_types = (SERVICE_ALERTS,)

    def sink(self, *streams: DataFrame) -> DataStreamWriter:
        fetched_at = epoch_to_timestamp("feed_timestamp")
        observations = filter_valid_alerts(*streams).select(
            *ALERT_KEY,
            fetched_at.alias("first_seen"),
            fetched_at.alias("last_seen"),
            "header_text",
            lit(True).alias("is_posted"),
            lit(None).cast("timestamp").alias("withdrawn_at"),
            self.bucket("feed_base64").alias("bucket"),
            lit(_ACTIVE_SPAN).alias("span"),
        )
        return observations.filter(all_not_null("last_seen")).writeStream.foreachBatch(
            self.absorb
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot_table = self.stored("bucket", "day", name="snapshots")
        status_table = self.stored("bucket", "span")
        day = day_number(unix_seconds("last_seen")).alias("day")
        updated_partitions = snapshot_table.upsert(
            batch_id,
            batch_df.select("feed_base64", "last_seen", "bucket", day),
            add_distinct,
        )
        recent_snapshots = snapshot_table.read(
            _partitions_from_earliest_day(snapshot_table, updated_partitions)
        ).select("feed_base64", "last_seen")

        status_table.recover()
        status_table.declare(batch_df.schema)
        affected_partitions = find_overlapping_partitions(
            status_table, updated_partitions
        )
        unmatched_keys = (
            batch_df.select(*ALERT_KEY)
            .distinct()
            .join(status_table.read(affected_partitions), list(ALERT_KEY), "left_anti")
        )
        if not unmatched_keys.isEmpty():
            affected_partitions += status_table.partitions_of(
                status_table.read().join(unmatched_keys, list(ALERT_KEY), "left_semi")
            )
        status_table.upsert(
            batch_id, batch_df, partial(_merge, recent_snapshots), affected_partitions
        )

    def read(self) -> DataFrame:
        return self.stored("bucket", "span").read().drop("bucket", "span")


def _partitions_from_earliest_day(
    snapshot_table: PartitionedTable, updated_partitions: list[str]
) -> list[str]:
    """List each updated bucket's partitions from its earliest updated day onward."""
    earliest_days = dict(
        sorted(
            ((bucket, days.start) for bucket, days in map(days_of, updated_partitions)),
            reverse=True,
        )
    )
    partitions = (
        (name, *days_of(name))
        for bucket in earliest_days
        for name in snapshot_table.partitions(bucket)
    )
    return [
        name for name, bucket, days in partitions if days.start >= earliest_days[bucket]
    ]


def _merge(
    snapshots: DataFrame, existing_alerts: DataFrame, observations: DataFrame
) -> DataFrame:
    header_sort_key = struct(
        -unix_seconds("last_seen"), isnull("header_text"), "header_text"
    )
    alerts = (
        existing_alerts.unionByName(observations)
        .groupBy(*ALERT_KEY, "bucket")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min(header_sort_key)["header_text"].alias("header_text"),
            when(
                F.max("withdrawn_at") > F.max("last_seen"), F.max("withdrawn_at")
            ).alias("known_absent_at"),
        )
    )
    # A snapshot has a null entity_id and sorts before the alerts last seen in it, so next_snapshot is strictly later.
    timeline = scan(
        alerts.unionByName(snapshots.distinct(), allowMissingColumns=True),
        ["feed_base64"],
        ["last_seen", "entity_id"],
        {"next_snapshot": following(when(isnull("entity_id"), col("last_seen")))},
        block=to_utc_date(col("last_seen")),
    )
    withdrawal_span = span_name(
        *[day_number(unix_seconds(name)) for name in ("last_seen", "withdrawn_at")]
    )
    return (
        timeline.filter(all_not_null("entity_id"))
        .withColumn("withdrawn_at", least("known_absent_at", "next_snapshot"))
        .withColumn("is_posted", isnull("withdrawn_at"))
        .withColumn(
            "span", when(col("is_posted"), _ACTIVE_SPAN).otherwise(withdrawal_span)
        )
        .select(*existing_alerts.columns)
    )
