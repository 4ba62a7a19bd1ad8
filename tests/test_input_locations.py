"""Tests for reading extracts and writing tables on any filesystem that Spark supports."""

import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tests.comparing import assert_matches_reference_sql, to_arrow, to_tuples
from tests.extracts import march_date
from timepoint.definitions import get_reference_sql
from timepoint.registry import all_queries
from timepoint.schemas import VEHICLE_POSITIONS
from timepoint.sources import files
from timepoint.sources.extract import Extract
from timepoint.sources.listing import group_files_by_schema, list_partitions
from timepoint.sources.tables import replace_table

QUERIES = [
    "agency_activity_rollup",
    "agency_listing",
    "alert_delay_impact",
    "alert_versions",
    "approx_busiest_stops",
    "approx_delay_percentiles",
    "approx_mirrored_feeds",
    "approx_rolling_distincts",
    "archive_coverage_gaps",
    "build_all_models",
    "cluster_route_speed_profiles",
    "current_feed_catalog",
    "earliest_arrivals",
    "feed_health_daily",
    "feed_key_audit",
    "feed_silences",
    "feed_summary",
    "field_completeness",
]

QUERIES_WITH_WRITES = ["approx_rolling_distincts", "build_all_models"]


@pytest.fixture(scope="module")
def mounted(spark, tmp_path_factory):
    """Provide a function that maps a temporary path to a Hadoop ViewFS URI, which only Spark can resolve."""
    base_dir = str(tmp_path_factory.getbasetemp())
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lake.link./data", f"file://{base_dir}"
    )
    return lambda path: f"viewfs://lake/data{str(path).removeprefix(base_dir)}"


@pytest.fixture
def mounted_shared_folder(spark, mounted, tmp_path, monkeypatch):
    """Return a temporary directory whose ViewFS URI is patched in as the shared checkpoint directory."""
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: mounted(tmp_path)
    )
    return tmp_path


@pytest.fixture
def cluster(spark, monkeypatch):
    """Return the Spark session with its master patched to simulate a YARN cluster."""
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    return spark


@pytest.mark.parametrize("name", QUERIES)
def test_query_reads_path_without_scheme_on_cluster(cluster, awkward, name):
    query = all_queries()[name]
    result_df = query(cluster, awkward.folder)
    if get_reference_sql(query):
        assert_matches_reference_sql(result_df, query, awkward.folder)
    else:
        assert (
            to_arrow(result_df).num_rows
            == query(cluster, f"file://{awkward.folder}").count()
        )


def test_query_reads_from_viewfs(cluster, awkward, mounted):
    query = all_queries()["agency_activity_rollup"]
    assert_matches_reference_sql(
        query(cluster, mounted(awkward.folder)), query, awkward.folder
    )


def test_detects_parquet_column_types_on_viewfs(spark, mounted, tmp_path):
    (table_dir := tmp_path / f"{VEHICLE_POSITIONS}.parquet").mkdir()
    columns = {
        "date": [march_date(10)],
        "base64url": ["42"],
        "timestamp": pa.array([7], pa.uint64()),
    }
    pq.write_table(
        pa.table({**columns, "trip_id": pa.nulls(1)}), table_dir / "part-0.parquet"
    )
    positions_df = Extract(spark, mounted(tmp_path)).positions
    assert to_tuples(
        positions_df.select("feed_base64", "timestamp", "trip_id", "speed")
    ) == [("42", 7, None, None)]
    assert dict(positions_df.dtypes)["timestamp"] == "bigint"


def test_table_without_files_is_empty(spark, mounted, tmp_path):
    (tmp_path / f"{VEHICLE_POSITIONS}.parquet").mkdir()
    assert Extract(spark, mounted(tmp_path)).positions.isEmpty()


def test_tolerates_extra_column_with_unsupported_type(spark, mounted, tmp_path):
    columns = {
        "date": [march_date(10)],
        "base64url": ["42"],
        "loaded_at": pa.array([1], pa.timestamp("ns")),
    }
    pq.write_table(
        pa.table({**columns, "timestamp": [7]}),
        tmp_path / f"{VEHICLE_POSITIONS}.parquet",
    )
    assert to_tuples(
        Extract(spark, mounted(tmp_path)).positions.select("feed_base64", "timestamp")
    ) == [("42", 7)]


@pytest.mark.parametrize("name", QUERIES_WITH_WRITES)
def test_query_writes_tables_to_viewfs(cluster, awkward, mounted_shared_folder, name):
    query = all_queries()[name]
    assert_matches_reference_sql(query(cluster, awkward.folder), query, awkward.folder)
    assert any(mounted_shared_folder.rglob("*.parquet"))


def test_replace_table_overwrites_tables_but_not_unrelated_files_on_viewfs(
    spark, mounted, tmp_path
):
    replace_table(spark.range(3), mounted(tmp_path / "table"))
    assert to_tuples(replace_table(spark.range(1), mounted(tmp_path / "table"))) == [
        (0,)
    ]
    (unrelated_file := tmp_path / "table" / "my notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="my notes.txt"):
        replace_table(spark.range(1), mounted(tmp_path / "table"))
    assert unrelated_file.read_text() == "keep"


def test_viewfs_listing_works_on_driver_and_raises_on_executor(
    spark, mounted, tmp_path
):
    (tmp_path / "table").mkdir()
    assert files.names_in(mounted(tmp_path)) == ["table"]
    assert files.exists(mounted(tmp_path / "table")) and not files.exists(
        mounted(tmp_path / "absent")
    )
    assert spark.sparkContext.parallelize([str(tmp_path)], 1).flatMap(
        files.names_in
    ).collect() == ["table"]
    with pytest.raises(Py4JJavaError, match="needs Arrow to reach viewfs://lake"):
        spark.sparkContext.parallelize([mounted(tmp_path)], 1).flatMap(
            files.names_in
        ).collect()


def test_reads_archive_with_mixed_schemas_on_viewfs(spark, mounted, tmp_path):
    root = tmp_path / "my archive" / VEHICLE_POSITIONS
    for feed_key, data_type in (("007", pa.int64()), ("42", pa.uint64())):
        (partition_dir := root / "date=2026-03-10" / f"base64url={feed_key}").mkdir(
            parents=True
        )
        pq.write_table(
            pa.table({"timestamp": pa.array(range(50_000), data_type)}),
            partition_dir / "data.parquet",
        )
    positions_df = Extract(spark, mounted(root.parent)).positions
    assert sorted(to_tuples(positions_df.groupBy("feed_base64").max("timestamp"))) == [
        ("007", 49_999),
        ("42", 49_999),
    ]
    schema_groups = group_files_by_schema(
        spark, list_partitions(mounted(root)), local_files=1
    )
    assert [group.stored_types for group in schema_groups] == [
        {"timestamp": "bigint"},
        {"timestamp": "uint64"},
    ]
