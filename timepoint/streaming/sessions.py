"""Streaming sessionization of vehicle position reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    exists,
    format_string,
    isnull,
    lag,
    sequence,
    transform,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from timepoint.functions.clock import epoch_to_timestamp, epochs_to_timestamps
from timepoint.functions.filters import all_positive, all_not_null
from timepoint.operators.scan import time_block
from timepoint.operators.spells import sessionize_intervals
from timepoint.schemas import VEHICLE_KEY
from timepoint.sources.tables import add_distinct
from timepoint.streaming.live import StreamingTable
from timepoint.streaming.spans import (
    day_number,
    days_of,
    span_name,
    find_overlapping_partitions,
)

SESSION_GAP_S = 600


class VehicleSessions(StreamingTable):
    """Tracking sessions, partitioned by vehicle bucket and the day range in which a report could affect them.

    A late-arriving report can merge two multi-day sessions. To avoid rereading all their reports, each day's
    reports are also stored as *fragments*: the part of a session within one time block and one trip. Each
    batch rebuilds the fragments for its own days and recomputes the sessions whose spans overlap those days.
    """

    def sink(self, *streams: DataFrame) -> DataStreamWriter:
        (positions,) = streams
        reports = positions.filter(
            all_not_null("vehicle_id")
            & all_positive("timestamp")
            & epoch_to_timestamp("timestamp").isNotNull()
        )
        partition_cols = {
            "bucket": self.bucket(*VEHICLE_KEY),
            "day": day_number(col("timestamp")),
        }
        return (
            reports.select(*VEHICLE_KEY, "timestamp", "trip_id")
            .withColumns(partition_cols)
            .writeStream.foreachBatch(self.absorb)
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        report_table, fragment_table = (
            self.stored("bucket", "day", name=name) for name in ("reports", "fragments")
        )
        updated_partitions = report_table.upsert(batch_id, batch_df, add_distinct)
        fragment_table.replace_partitions(
            _build_session_fragments(report_table.read(updated_partitions))
        )

        session_table = self.stored("bucket", "span")
        session_table.recover()
        affected_partitions = find_overlapping_partitions(
            session_table, updated_partitions
        )
        spanned_partitions = [
            f"{bucket}/day={day}"
            for bucket, days in map(days_of, affected_partitions)
            for day in days
        ]
        first_day = day_number(unix_seconds("session_start") - SESSION_GAP_S)
        last_day = day_number(unix_seconds("session_end") + SESSION_GAP_S)
        day_partitions = transform(
            sequence(first_day, last_day),
            lambda day: format_string("bucket=%d/day=%d", "bucket", day),
        )
        sessions = (
            _merge_session_fragments(
                fragment_table.read([*updated_partitions, *spanned_partitions])
            )
            .withColumn("span", span_name(first_day, last_day))
            .filter(
                exists(
                    day_partitions, lambda partition: partition.isin(updated_partitions)
                )
            )
        )
        session_table.upsert(
            batch_id, sessions, lambda _, new_df: new_df, affected_partitions
        )

    def read(self) -> DataFrame:
        return self.stored("bucket", "span").read().drop("bucket", "span")


def _build_session_fragments(reports: DataFrame) -> DataFrame:
    vehicle_window = Window.partitionBy("block", *VEHICLE_KEY).orderBy("timestamp")
    is_fragment_start = isnull("gap") | (col("gap") > SESSION_GAP_S)
    return (
        reports.withColumn("block", time_block("timestamp"))
        .withColumn("gap", col("timestamp") - lag("timestamp").over(vehicle_window))
        .withColumn(
            "opened_at",
            F.max(when(is_fragment_start, col("timestamp"))).over(vehicle_window),
        )
        .groupBy("block", *VEHICLE_KEY, "bucket", "day", "opened_at", "trip_id")
        .agg(
            F.max("timestamp").alias("last_at"),
            count_if(~col("gap").eqNullSafe(0)).alias("reports"),
        )
        .drop("block")
    )


def _merge_session_fragments(fragments: DataFrame) -> DataFrame:
    return (
        sessionize_intervals(
            fragments, VEHICLE_KEY, ["opened_at", "trip_id"], "last_at", SESSION_GAP_S
        )
        .groupBy(*VEHICLE_KEY, "bucket", "chain_no")
        .agg(
            F.min("opened_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            F.sum("reports").alias("report_count"),
            count_distinct("trip_id").alias("trip_count"),
        )
        .select(
            *VEHICLE_KEY,
            *epochs_to_timestamps("session_start", "session_end"),
            "report_count",
            "trip_count",
            "bucket",
        )
    )
