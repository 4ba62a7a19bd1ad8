"""Test sketch estimates against exact results."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, length, lit

from tests.comparing import assert_same_result, to_tuples
from tests.extracts import march_date
from timepoint.sketches.distincts import (
    SKETCH_BITS,
    daily_sketches,
    estimate_rolling_distinct_counts,
)
from timepoint.sketches.distributions import PERCENTILES, estimate_delay_percentiles
from timepoint.sketches.mirrors import find_mirrored_feeds


def test_high_cardinality_sketches_are_bounded_accurate_and_ignore_duplicates(spark):
    positions_df = spark.range(300_000).select(
        date_add(lit(march_date(1)), (col("id") / 150_000).cast("int")).alias(
            "partition_date"
        ),
        lit("feed").alias("feed_base64"),
        (col("id") % 200_000).cast("string").alias("vehicle_id"),
        lit(None).cast("string").alias("trip_id"),
        col("id").alias("timestamp"),
    )
    sketches_df = daily_sketches(positions_df)
    assert (
        sketches_df.agg(F.max(length("reports"))).first()[0] <= 8 * 2**SKETCH_BITS + 24
    )
    estimates_df = estimate_rolling_distinct_counts(sketches_df).drop("total_records")
    last_day_row = estimates_df.filter(col("partition_date") == march_date(2)).first()
    assert last_day_row[2:] == (
        pytest.approx(200_000, rel=0.05),
        0,
        pytest.approx(300_000, rel=0.05),
    )
    duplicate_sketches_df = daily_sketches(
        positions_df.union(positions_df).repartition(5)
    )
    assert_same_result(
        estimate_rolling_distinct_counts(duplicate_sketches_df).drop("total_records"),
        estimates_df,
    )


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_approximate_percentiles_are_within_rank_error_bound(request, tables):
    extract = request.getfixturevalue(tables)
    delays_by_route = defaultdict(list)
    predictions_df = extract.trip_updates.filter("arrival_delay IS NOT NULL").orderBy(
        "arrival_delay"
    )
    for feed, route, delay in to_tuples(
        predictions_df.select("feed_base64", "route_id", "arrival_delay")
    ):
        delays_by_route[feed, route].append(delay)
    for feed, route, count, minimum, maximum, *estimates in to_tuples(
        estimate_delay_percentiles(extract.trip_updates)
    ):
        delays = delays_by_route.pop((feed, route))
        assert (count, minimum, maximum) == (len(delays), delays[0], delays[-1])
        for percent, estimate in zip(PERCENTILES, estimates):
            ranks = [rank for rank, delay in enumerate(delays, 1) if delay == estimate]
            assert (
                min(abs(rank - percent * count / 100) for rank in ranks)
                <= count / 200 + 1
            )
    assert not delays_by_route
