"""Gaps-and-islands operators: collapsing runs of unchanged state and sessionizing intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from timepoint.operators.scan import (
    before,
    row_number,
    running_aggregate,
    scan,
    time_block,
)


def collapse_state_intervals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_cols: Sequence[str],
    peaks: Sequence[str] = (),
) -> DataFrame:
    """Collapse each group's consecutive rows with equal `state_cols` into one interval.

    `df` must be unique per group and `time_col`, which is in seconds. Each interval has `first_at`, `last_at`,
    its row count as `length`, the maximum of each column in `peaks`, and the timestamps of the adjacent rows
    as `previous_at` and `next_at`.

    Intervals are first computed within each time block. Only those at a block boundary, at most two per
    block, are then merged across the group.
    """
    null_time = lit(None).cast("bigint")
    point_intervals = df.select(
        *keys,
        *state_cols,
        *peaks,
        time_block(time_col).alias("_block"),
        col(time_col).alias("first_at"),
        col(time_col).alias("last_at"),
        lit(1).alias("length"),
        null_time.alias("previous_at"),
        null_time.alias("next_at"),
    )
    intervals = _merge_adjacent_intervals(
        point_intervals, ["_block", *keys], state_cols, peaks
    ).drop("_block")
    at_boundary = col("previous_at").isNull() | col("next_at").isNull()
    return intervals.filter(~at_boundary).unionByName(
        _merge_adjacent_intervals(
            intervals.filter(at_boundary), keys, state_cols, peaks
        )
    )


def _merge_adjacent_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    state_cols: Sequence[str],
    peaks: Sequence[str],
) -> DataFrame:
    """Merge each interval with a null `previous_at` into the preceding interval if their states match."""
    window = Window.partitionBy(*keys).orderBy("first_at")
    state = struct(*state_cols)
    is_continuation = col("previous_at").isNull() & state.eqNullSafe(
        lag(state).over(window)
    )
    flagged = intervals.withColumns(
        {
            "_opens": ~is_continuation,
            "previous_at": coalesce("previous_at", lag("last_at").over(window)),
            "next_at": coalesce("next_at", lead("first_at").over(window)),
        }
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        flagged.withColumn(
            "_spell", F.sum(col("_opens").cast("int")).over(running_window)
        )
        .groupBy(*keys, "_spell", *state_cols)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("length").alias("length"),
            min_by("previous_at", "first_at").alias("previous_at"),
            max_by("next_at", "first_at").alias("next_at"),
            *[F.max(name).alias(name) for name in peaks],
        )
        .drop("_spell")
    )


def sessionize_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    end_col: str,
    max_gap: int,
) -> DataFrame:
    """Assign each group's intervals to sessions. Intervals may overlap or be nested.

    `order_by` must begin with the interval start, in seconds, and have no ties. Adds `gap`, the time since the
    latest preceding end (null for the first row); `chain_no`, the session number, which increments after a gap
    above `max_gap`; and `link_no`, the row number within the session.
    """
    with_max_end = scan(
        intervals,
        keys,
        order_by,
        {"_reach": before(F.max, end_col), "_place": row_number()},
    )
    with_gaps = with_max_end.withColumn("gap", col(order_by[0]) - col("_reach"))
    is_session_start = coalesce(col("gap") > max_gap, lit(True))
    window_aggs = {
        "chain_no": running_aggregate(F.sum, is_session_start.cast("int")),
        "_opened_at": running_aggregate(F.max, when(is_session_start, col("_place"))),
    }
    return (
        scan(with_gaps, keys, order_by, window_aggs)
        .withColumn("link_no", col("_place") - col("_opened_at") + 1)
        .drop("_reach", "_place", "_opened_at")
    )
