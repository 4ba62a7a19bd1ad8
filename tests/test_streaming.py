"""Test streaming tables in cases that an in-order replay does not cover: crashes and late-arriving data."""

from pathlib import Path

import pytest
from pyspark.sql.functions import dayofmonth, unix_seconds

from tests.comparing import assert_matches_reference_sql, get_parquet_mtimes, to_tuples
from tests.extracts import NOON_EPOCH, entry, make_feed_row
from timepoint.sources.archive import write_feed
from timepoint.streaming import queries
from timepoint.streaming.alerts import AlertBoard
from timepoint.streaming.delays import DelaysAtStops, LateTripEpisodes
from timepoint.streaming.live import StreamingTable
from timepoint.streaming.models import (
    FeedSummary,
    Locations,
    StagedFeed,
    VehicleActivity,
)
from timepoint.streaming.sessions import VehicleSessions
from timepoint.streaming.vehicles import LatestVehicleState

TRIP = {"start_date": "20260310", "trip_id": "t"}


@pytest.fixture
def deliver(extract_of, tmp_path):
    """Return a helper that appends rows to a partitioned archive and ingests them into a streaming table."""

    def append_and_ingest(table: StreamingTable, **feeds: list[dict]) -> None:
        extract = extract_of(**feeds)
        for feed_type in feeds:
            write_feed(extract.feed(feed_type), str(tmp_path / "archive"), feed_type)
        table.catch_up(str(tmp_path / "archive"))

    return append_and_ingest


def seconds(*columns: str) -> list:
    return [unix_seconds(name) - NOON_EPOCH for name in columns]


def delete_last_commit(table: StreamingTable) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(table.path, "checkpoint", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


@pytest.mark.parametrize(
    "kind, query",
    [
        (VehicleSessions, queries.stream_vehicle_sessions),
        (AlertBoard, queries.stream_alert_board),
    ],
)
def test_tables_that_update_existing_rows_handle_out_of_order_data(
    spark, medium, tmp_path, kind, query
):
    table = kind(spark, str(tmp_path / "live"), buckets=2)
    archive_path = str(tmp_path / "archive")
    (feed_type,) = table.feed_types
    for remainder in (2, 0, 1):
        batch_df = medium.table(feed_type).filter(dayofmonth("date") % 3 == remainder)
        batch_df.write.mode("append").parquet(f"{archive_path}/{feed_type}")
        table.catch_up(archive_path)
    assert_matches_reference_sql(table.read(), query, medium.folder)


def test_late_arriving_snapshot_splits_episode(spark, deliver, tmp_path):
    def make_update(offset_s: int, delay: int, day: int) -> dict:
        return make_feed_row(
            day, feed_timestamp=NOON_EPOCH + offset_s, trip_delay=delay, **TRIP
        )

    table = LateTripEpisodes(spark, str(tmp_path / "live"))
    deliver(table, trip_updates=[make_update(0, 400, 10), make_update(120, 500, 10)])
    deliver(table, trip_updates=[make_update(60, 300, 12)])
    episodes_df = table.read().select(
        *seconds("late_from", "recovered_at"), "peak_delay"
    )
    assert set(to_tuples(episodes_df)) == {(0, 60, 400), (120, None, 500)}


def test_alert_missing_from_snapshot_is_withdrawn_until_it_reappears(
    spark, deliver, tmp_path
):
    def get_withdrawal_times() -> dict:
        return dict(
            to_tuples(table.read().select("entity_id", *seconds("withdrawn_at")))
        )

    table = AlertBoard(spark, str(tmp_path / "live"))
    deliver(
        table,
        service_alerts=[
            make_feed_row(10, entity_id="works", feed_timestamp=NOON_EPOCH)
        ],
    )
    deliver(
        table,
        service_alerts=[
            make_feed_row(11, entity_id="ice", feed_timestamp=NOON_EPOCH + 90_000)
        ],
    )
    assert get_withdrawal_times() == {"works": 90_000, "ice": None}
    deliver(
        table,
        service_alerts=[
            make_feed_row(12, entity_id="works", feed_timestamp=NOON_EPOCH + 90_000)
        ],
    )
    assert get_withdrawal_times() == {"works": None, "ice": None}


def test_withdrawn_alerts_are_not_rewritten_unless_they_reappear(
    spark, deliver, tmp_path
):
    def make_alerts(day: int, *names: str) -> list[dict]:
        return [
            make_feed_row(
                day, entity_id=name, feed_timestamp=NOON_EPOCH + 86400 * (day - 10)
            )
            for name in names
        ]

    table = AlertBoard(spark, str(tmp_path / "live"))
    deliver(
        table,
        service_alerts=[
            *make_alerts(1, "ice"),
            *make_alerts(2, "fog"),
            *make_alerts(3, "works"),
        ],
    )
    mtimes_before = get_parquet_mtimes(f"{table.path}/table")
    deliver(table, service_alerts=make_alerts(4, "works", "fog", "strike"))
    assert (
        len(mtimes_before.items() & get_parquet_mtimes(f"{table.path}/table").items())
        == 1
    )
    assert sorted(to_tuples(table.read().select("entity_id", "is_posted"))) == [
        ("fog", True),
        ("ice", False),
        ("strike", True),
        ("works", True),
    ]
