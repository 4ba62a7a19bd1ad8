import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_result, get_parquet_mtimes, to_tuples
from tests.extracts import make_feed_row, march_date
from timepoint.incremental.repeats import deduplicate_partitions
from timepoint.incremental.summary import FeedSummaryTable
from timepoint.plans.queries import feed_summary
from timepoint.schemas import TRIP_UPDATES
from timepoint.sources.archive import read_feed, write_feed
from timepoint.sources.tables import PartitionedTable
from timepoint.streaming.models import FeedSummary


def test_refresh_recovers_from_failure_before_upsert(
    spark, awkward, tmp_path, monkeypatch
):
    def fail_upsert(*args):
        raise ConnectionError

    table = FeedSummaryTable(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PartitionedTable, "upsert", fail_upsert)
        table.refresh(awkward.positions)
    table.refresh(awkward.positions)
    assert_same_result(table.read(), feed_summary(spark, awkward.folder))


def test_only_partitions_with_exact_duplicates_are_rewritten(
    spark, extract_of, tmp_path
):
    near_duplicates = [
        make_feed_row(9, trip_id="x"),
        make_feed_row(9, route_id="x"),
        make_feed_row(9, trip_id="X"),
    ]
    rows_with_duplicates = [
        make_feed_row(10),
        make_feed_row(10),
        make_feed_row(10, trip_id=""),
    ]
    df = extract_of(trip_updates=near_duplicates + rows_with_duplicates).trip_updates
    archive_path = str(tmp_path)
    write_feed(df, archive_path, TRIP_UPDATES)
    clean_partition_mtimes = get_parquet_mtimes(
        tmp_path / TRIP_UPDATES / "date=2026-03-09"
    )

    report = set(to_tuples(deduplicate_partitions(spark, archive_path, TRIP_UPDATES)))
    assert report == {
        (march_date(9), "feed", 3, 3, False),
        (march_date(10), "feed", 3, 2, True),
    }
    assert (
        get_parquet_mtimes(tmp_path / TRIP_UPDATES / "date=2026-03-09")
        == clean_partition_mtimes
    )
    assert_same_result(read_feed(spark, archive_path, TRIP_UPDATES), df.distinct())

    mtimes_before_rerun = get_parquet_mtimes(tmp_path)
    assert (
        deduplicate_partitions(spark, archive_path, TRIP_UPDATES)
        .filter("rewritten")
        .isEmpty()
    )
    assert get_parquet_mtimes(tmp_path) == mtimes_before_rerun


def test_rewrite_recovers_partition_deleted_by_failed_commit(
    spark, extract_of, tmp_path, monkeypatch
):
    def fail_during_commit(*args):
        shutil.rmtree(tmp_path / TRIP_UPDATES / "date=2026-03-10")
        raise ConnectionError

    df = extract_of(
        trip_updates=[make_feed_row(), make_feed_row(), make_feed_row(trip_id="t")]
    ).trip_updates
    archive_path = str(tmp_path)
    write_feed(df, archive_path, TRIP_UPDATES)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            "timepoint.incremental.repeats._replace_files", fail_during_commit
        )
        deduplicate_partitions(spark, archive_path, TRIP_UPDATES)
    deduplicate_partitions(spark, archive_path, TRIP_UPDATES)
    assert_same_result(read_feed(spark, archive_path, TRIP_UPDATES), df.distinct())


def test_rewrite_preserves_columns_unused_by_models(spark, tmp_path):
    partition_dir = tmp_path / TRIP_UPDATES / "date=2026-03-10/base64url=007"
    partition_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"trip_id": ["t", "t", "t"], "platform": ["1", "1", "2"]}),
        partition_dir / "data.parquet",
    )
    assert to_tuples(deduplicate_partitions(spark, str(tmp_path), TRIP_UPDATES)) == [
        (march_date(10), "007", 3, 2, True)
    ]
    assert sorted(to_tuples(spark.read.parquet(str(partition_dir)))) == [
        ("t", "1"),
        ("t", "2"),
    ]
