import io
import json
import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.comparing import assert_same_result, get_parquet_mtimes, to_tuples
from tests.extracts import march_date
from timepoint import session
from timepoint.schemas import FEED_TYPES, VEHICLE_POSITIONS
from timepoint.sources import files, inventory
from timepoint.sources.archive import read_feed
from timepoint.sources.extract import Extract
from timepoint.sources.listing import group_files_by_schema, list_partitions
from timepoint.sources.tables import PartitionedTable, upsert_by_key, replace_table


def test_archive_round_trip_preserves_data(spark, awkward):
    archived = Extract(spark, awkward.as_archive())
    for feed_type in FEED_TYPES:
        assert_same_result(archived.feed(feed_type), awkward.feed(feed_type))


def test_read_feed_casts_protobuf_types_and_fills_missing_columns(spark, tmp_path):
    folder = tmp_path / VEHICLE_POSITIONS / "date=2026-03-10/base64url=42"
    folder.mkdir(parents=True)
    columns = {
        "timestamp": pa.array([1773144000], pa.uint64()),
        "speed": pa.array([1.5], pa.float32()),
    }
    pq.write_table(pa.table(columns), folder / "data.parquet")
    df = read_feed(spark, str(tmp_path), VEHICLE_POSITIONS)
    assert to_tuples(df.select("feed_base64", "timestamp", "speed", "trip_id")) == [
        ("42", 1773144000, 1.5, None)
    ]
    assert dict(df.dtypes)["timestamp"] == "bigint"


def test_unpartitioned_table_supports_unsigned_epochs(spark, tmp_path):
    columns = {
        "date": [march_date(10)],
        "base64url": ["42"],
        "timestamp": pa.array([7], pa.uint64()),
    }
    pq.write_table(pa.table(columns), tmp_path / f"{VEHICLE_POSITIONS}.parquet")
    df = Extract(spark, str(tmp_path)).positions
    assert to_tuples(df.select("partition_date", "feed_base64", "timestamp")) == [
        (march_date(10), "42", 7)
    ]


def test_read_feed_handles_schema_drift_across_files(spark, tmp_path):
    dtypes = [
        pa.int64(),
        pa.uint64(),
        pa.uint32(),
        pa.int16(),
        pa.float64(),
        pa.int64(),
    ]
    for index, dtype in enumerate(dtypes):
        (
            folder := tmp_path
            / VEHICLE_POSITIONS
            / f"date=2026-03-10/base64url={index}"
        ).mkdir(parents=True)
        columns = dict.fromkeys(
            ("timestamp", "direction_id", "current_status", "speed"),
            pa.array([index], dtype),
        )
        pq.write_table(
            pa.table({**columns, "trip_id": pa.nulls(1)}), folder / "data.parquet"
        )
    df = read_feed(spark, str(tmp_path), VEHICLE_POSITIONS, row_ids=True).select(
        "trip_id", *columns
    )
    assert sorted(to_tuples(df)) == [
        (None, *[index] * 4) for index in range(len(dtypes))
    ]

    partitions = list_partitions(str(tmp_path / VEHICLE_POSITIONS))
    assert len(group_files_by_schema(spark, partitions)) == 5 and group_files_by_schema(
        spark, partitions, local_files=2
    ) == group_files_by_schema(spark, partitions)


def test_inventory_is_written_as_single_json_array_in_entry_order(
    spark, awkward, tmp_path
):
    inventory.write_inventory(awkward.inventory, str(tmp_path / "inventory"))
    (json_path,) = tmp_path.glob("inventory/*.txt")
    expected = to_tuples(awkward.inventory.orderBy("entry_no").drop("entry_no"))
    assert [
        entry["agency_name"] for entry in json.loads(json_path.read_text("utf-8"))
    ] == [e[3] for e in expected]
    assert to_tuples(inventory.read_inventory(spark, str(json_path))) == [
        (n, *e) for n, e in enumerate(expected)
    ]


def test_read_inventory_from_url(spark, monkeypatch):
    monkeypatch.setattr(
        files,
        "urlopen",
        lambda url, timeout: io.BytesIO(b'[{"agency_id": "a", "new": 1}]'),
    )
    inventory_df = inventory.read_inventory(
        spark, "https://archive.example/inventory.json"
    )
    assert to_tuples(inventory_df.select("entry_no", "agency_id", "system_id")) == [
        (0, "a", None)
    ]


def test_read_inventory_rejects_truncated_json(spark, tmp_path):
    (tmp_path / "inventory.json").write_text('[{"agency_id": "a"}, {"age')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        inventory.read_inventory(spark, str(tmp_path / "inventory.json")).collect()


def test_replace_table_removes_stale_partitions(spark, tmp_path):
    replace_table(spark.range(3).withColumn("part", col("id")), str(tmp_path), ["part"])
    assert to_tuples(
        replace_table(
            spark.range(1).withColumn("part", col("id")), str(tmp_path), ["part"]
        )
    ) == [(0, 0)]


def test_replace_table_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.tex").write_text("mine")
    with pytest.raises(FileExistsError):
        replace_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "thesis.tex").read_text() == "mine"


def add_up(existing_df, updates_df):
    return (
        existing_df.unionByName(updates_df)
        .groupBy("day", "key")
        .agg(F.sum("total").alias("total"))
    )


@pytest.fixture
def totals(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), ["day"])

    def make_df(*records):
        return spark.createDataFrame(records, "day date, key string, total bigint")

    table.upsert(
        1,
        make_df((march_date(1), "a", 1), (march_date(2), "a", 1), (None, None, 1)),
        add_up,
    )
    return table, make_df


def test_upsert_rewrites_only_affected_partitions(totals):
    table, make_df = totals
    mtimes_before = get_parquet_mtimes(table.path)
    table.upsert(
        2, make_df((None, None, 5), (None, "b", 7)), upsert_by_key(["day", "key"])
    )
    assert set(to_tuples(table.read())) == {
        (march_date(1), "a", 1),
        (march_date(2), "a", 1),
        (None, None, 5),
        (None, "b", 7),
    }
    assert len(mtimes_before.items() & get_parquet_mtimes(table.path).items()) == 2


def test_upsert_is_idempotent_after_partial_overwrite_failure(totals, monkeypatch):
    table, make_df = totals
    updates_df = make_df((march_date(1), "a", 10), (march_date(2), "a", 10))
    original_overwrite = PartitionedTable._overwrite

    def fail_during_overwrite(self, merged_df):
        original_overwrite(self, merged_df.filter(col("day") == march_date(1)))
        shutil.rmtree(f"{self.path}/day={march_date(2)}")
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PartitionedTable, "_overwrite", fail_during_overwrite)
        table.upsert(2, updates_df, add_up)
    table.upsert(2, updates_df, add_up)
    table.upsert(2, updates_df, add_up)
    assert set(to_tuples(table.read())) == {
        (march_date(1), "a", 11),
        (march_date(2), "a", 11),
        (None, None, 1),
    }


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in session.scratch_folder(
        spark, "example"
    )


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None, master="yarn"),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(mock_spark)


def test_cluster_rejects_local_filesystem_paths(spark, monkeypatch):
    assert session.qualify_path(spark, "data") == str(Path("data").absolute())
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert session.qualify_path(spark, "s3a://bucket/data") == "s3a://bucket/data"
    with pytest.raises(ValueError, match="full URI"):
        PartitionedTable(spark, "warehouse/table", ["day"])
