"""Tests for model behaviour not specified by the reference SQL: IDs, retained rows, sort order and query plans."""

import itertools

import pytest

from tests.comparing import (
    assert_same_result,
    get_parquet_mtimes,
    get_query_plan,
    to_tuples,
)
from timepoint.plans import queries
from timepoint.plans.build import build_models
from timepoint.plans.data_tests import NotNull, Unique, run_data_tests
from timepoint.quality.conformance import quarantine_invalid_positions


@pytest.fixture(scope="module")
def archive(awkward) -> str:
    return awkward.as_archive()


def test_mart_plan_prunes_surrogate_key_and_pushes_down_filter(spark, small):
    plan = get_query_plan(queries.vehicle_activity(spark, small.folder))
    assert "PushedFilters: [IsNotNull(vehicle_id)]" in plan and "md5" not in plan


@pytest.mark.parametrize(
    "mart, time, name",
    [
        (queries.feed_summary, "date", "feed_url"),
        (queries.vehicle_activity, "hour", "vehicle_id"),
    ],
)
def test_marts_are_sorted_by_time_descending_with_nulls_last(
    spark, awkward, mart, time, name
):
    keys = [
        (row[time], row[name])
        for row in mart(spark, awkward.folder).toArrow().to_pylist()
    ]
    sorted_by_name = sorted(keys, key=lambda key: (key[1] is None, key[1]))
    assert keys == sorted(
        sorted_by_name, key=lambda key: (key[0] is not None, key[0]), reverse=True
    )


def test_data_tests_count_failures_without_raising(spark):
    model_df = spark.createDataFrame(
        [("a",), ("a",), ("a",), ("b",), (None,), (None,)], "id string"
    )
    report_df = run_data_tests(
        lambda name: model_df, [NotNull("m", ["id"]), Unique("m", "id")]
    )
    assert to_tuples(report_df) == [
        ("m", "id", "not_null", 6, 2, False),
        ("m", "id", "unique", 6, 1, False),
    ]


def test_single_model_build_is_idempotent(spark, awkward, tmp_path):
    inventory = awkward.as_inventory_json()
    for _ in range(2):
        build_models(
            spark,
            "no-archive",
            inventory,
            str(tmp_path),
            select=["stg_available_feeds"],
        )
        assert [path.name for path in tmp_path.iterdir()] == ["stg_available_feeds"]
        assert (
            spark.sql("SELECT count(*) FROM stg_available_feeds").first()[0]
            == awkward.inventory.count()
        )
    with pytest.raises(ValueError, match="Unknown model fares"):
        build_models(spark, "no-archive", select=["fares"])


def test_quarantine_is_idempotent_and_preserves_all_rows(awkward, tmp_path):
    for _ in range(2):
        valid_df, quarantined_df = quarantine_invalid_positions(
            awkward.positions, str(tmp_path / "good"), str(tmp_path / "bad")
        )
    assert not valid_df.isEmpty()
    assert_same_result(
        valid_df.unionByName(quarantined_df.drop("reasons")), awkward.positions
    )


def test_staging_from_archive_writes_no_files(spark, archive):
    mtimes_before = get_parquet_mtimes(
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir")
    )
    assert (
        not queries.stg_vehicle_positions(spark, archive).isEmpty()
        and get_parquet_mtimes(checkpoint_dir) == mtimes_before
    )
