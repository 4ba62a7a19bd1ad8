"""Test the skew-safe operators against equivalent reference implementations."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    first,
    last,
    lit,
    md5,
    spark_partition_id,
)

from tests.comparing import (
    assert_same_result,
    assert_same_rows,
    get_query_plan,
    to_tuples,
)
from timepoint.operators import scan as folds
from timepoint.operators.copies import (
    count_distinct_in_duplicates,
    deduplicate_by_key,
    rank_duplicates,
)
from timepoint.operators.joins import join_asof, join_lookup, join_within_tolerance
from timepoint.operators.percentiles import percentile, ranked_histogram
from timepoint.operators.scan import BLOCK_SECONDS, scan
from timepoint.operators.skew import hot_key_predicate
from timepoint.operators.spells import sessionize_intervals, collapse_state_intervals
from timepoint.session import configured


@pytest.fixture(scope="module")
def readings() -> list[tuple]:
    """Return (key, second, value) tuples spanning many blocks, with a hot null key and all-null blocks."""
    rng = random.Random(5)
    seconds = rng.sample(
        range(-3 * BLOCK_SECONDS, 30 * BLOCK_SECONDS, BLOCK_SECONDS // 24), 500
    )
    return [
        (
            rng.choice([None, None, None, None, "a", "a", "b"]),
            second,
            rng.choice([None, None, 1, 1, 1, -7]),
        )
        for second in sorted(seconds)
    ]


@pytest.fixture(scope="module")
def rows(spark, readings):
    return spark.createDataFrame(
        readings, "key string, second bigint, value int"
    ).repartition(4)


def group_by_key(readings: list[tuple]) -> dict:
    return {
        key: [reading[1:] for reading in readings if reading[0] == key]
        for key in (None, "a", "b")
    }


def test_scan_matches_native_window_functions(rows):
    ordered_window = Window.partitionBy("key").orderBy("second")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = ordered_window.rowsBetween(1, Window.unboundedFollowing)
    cases = {
        "previous": (
            folds.previous("value"),
            last("value", True).over(preceding_window),
        ),
        "following": (
            folds.following("value"),
            first("value", True).over(following_window),
        ),
        "least_before": (
            folds.before(F.min, "value"),
            F.min("value").over(preceding_window),
        ),
        "sum_so_far": (
            folds.running_aggregate(F.sum, "value"),
            F.sum("value").over(ordered_window),
        ),
        "total": (
            folds.group_aggregate(F.sum, "value"),
            F.sum("value").over(Window.partitionBy("key")),
        ),
        "place": (folds.row_number(), count("*").over(ordered_window)),
    }
    assert_same_result(
        scan(
            rows, ["key"], ["second"], {name: fold for name, (fold, _) in cases.items()}
        ),
        rows.withColumns(
            {name: window_expr for name, (_, window_expr) in cases.items()}
        ),
    )


def test_scan_distributes_single_key_across_partitions(spark):
    single_key_df = spark.range(0, 60 * BLOCK_SECONDS, 600).withColumn(
        "key", lit("hot")
    )
    with configured(spark, "spark.sql.adaptive.enabled", False):
        numbered_df = scan(
            single_key_df, ["key"], ["id"], {"place": folds.row_number()}
        )
        partition_ids = [
            pid
            for _, pid in to_tuples(numbered_df.select("place", spark_partition_id()))
        ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2


def test_state_intervals_span_block_boundaries(rows, readings):
    expected = []
    for key, series in group_by_key(readings).items():
        runs = [
            (value, [second for second, _ in run])
            for value, run in itertools.groupby(series, lambda r: r[1])
        ]
        padded_runs = [[None], *(seconds for _, seconds in runs), [None]]
        expected += [
            (
                key,
                value,
                seconds[0],
                seconds[-1],
                len(seconds),
                padded_runs[index][-1],
                padded_runs[index + 2][0],
            )
            for index, (value, seconds) in enumerate(runs)
        ]
    assert_same_rows(
        to_tuples(collapse_state_intervals(rows, ["key"], "second", ["value"])),
        expected,
    )


def test_long_interval_keeps_nested_intervals_in_one_session(spark):
    end = 10 * BLOCK_SECONDS
    intervals = [
        (0, end),
        (5, 6),
        (end - 9, end - 8),
        (end + 10, end + 11),
        (end + 22, end + 22),
    ]
    df = spark.createDataFrame(intervals, "start bigint, end bigint").withColumn(
        "key", lit(1)
    )
    sessions_df = sessionize_intervals(
        df, ["key"], ["start"], "end", max_gap=10
    ).orderBy("start")
    assert to_tuples(sessions_df.select("gap", "chain_no", "link_no")) == [
        (None, 1, 1),
        (5 - end, 1, 2),
        (-9, 1, 3),
        (10, 1, 4),
        (11, 2, 1),
    ]


def test_percentiles_match_nearest_rank_values(rows, readings):
    percents = [1, 50, 95, 100]
    actual = (
        ranked_histogram(rows, ["key"], "second")
        .groupBy("key")
        .agg(*[percentile("second", p) for p in percents])
    )
    expected = [
        (
            key,
            *[series[-(-percent * len(series) // 100) - 1][0] for percent in percents],
        )
        for key, series in group_by_key(readings).items()
    ]
    assert_same_rows(to_tuples(actual), expected)


def test_hot_key_predicate_matches_only_keys_above_threshold(rows):
    assert hot_key_predicate(rows, ["key"]) is None
    assert to_tuples(
        rows.filter(hot_key_predicate(rows, ["key"], hot_rows=200))
        .select("key")
        .distinct()
    ) == [(None,)]


def test_rank_duplicates_preserves_ranks_and_adjacency_for_hot_keys(rows):
    with_id_df = rows.withColumn("id", md5(col("second").cast("string")))
    ranked_df = rank_duplicates(with_id_df, ["key"], "id", hot_rows=100)
    assert_same_result(ranked_df, rank_duplicates(with_id_df, ["key"], "id"))
    assert len(list(itertools.groupby(row[0] for row in to_tuples(ranked_df)))) == 3


def test_distinct_counts_match_group_by_for_hot_and_regular_keys(rows):
    expected = rows.groupBy("key").agg(
        count("*").alias("copy_count"), count_distinct("value").alias("values")
    )
    assert_same_result(
        count_distinct_in_duplicates(rows, ["key"], {"values": "value"}, hot_rows=100),
        expected,
    )


def test_deduplicate_by_key_applies_group_limit_before_shuffle(rows):
    assert "row_number(), 1, Partial" in get_query_plan(
        deduplicate_by_key(rows, ["key"], ["second"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_oversized_lookup_is_salted_instead_of_broadcast(spark, rows, how):
    lookup_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)], "key string, extra int"
    )
    salted_df = join_lookup(
        rows, lookup_df, ["key"], how, broadcast_bytes=10, hot_rows=100
    )
    assert "Broadcast" not in get_query_plan(salted_df) and "_salt" in get_query_plan(
        salted_df
    )
    assert_same_result(salted_df, rows.join(lookup_df, "key", how))
    assert "BroadcastHashJoin" in get_query_plan(
        join_lookup(rows, lookup_df, ["key"], how)
    )


@pytest.fixture(scope="module")
def asks_and_events(spark):
    rng = random.Random(2)
    probes = [(key, second) for key in "abc" for second in range(-60, 60)]
    events = [
        (key, second, second * 2)
        for key in "ab"
        for second in rng.sample(range(-60, 60), 15)
    ]
    dfs = spark.createDataFrame(probes, "key string, at bigint"), spark.createDataFrame(
        events, "key string, sent bigint, value bigint"
    )
    return probes, events, dfs


def test_join_asof_matches_latest_event_within_tolerance(asks_and_events):
    probes, events, dfs = asks_and_events
    expected = [
        (
            key,
            ts,
            *max(
                [e[1:] for e in events if e[0] == key and 0 <= ts - e[1] <= 5],
                default=(None, None),
            ),
        )
        for key, ts in probes
    ]
    assert_same_rows(to_tuples(join_asof(*dfs, ["key"], "at", "sent", 5)), expected)


def test_join_within_tolerance_matches_each_event_in_range_once(asks_and_events):
    probes, events, dfs = asks_and_events
    expected = [
        (key, ts, *match)
        for key, ts in probes
        for match in [e[1:] for e in events if e[0] == key and abs(ts - e[1]) <= 5]
        or [(None, None)]
    ]
    assert_same_rows(
        to_tuples(join_within_tolerance(*dfs, ["key"], "at", "sent", 5)), expected
    )
