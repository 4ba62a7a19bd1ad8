"""Skew-resistant window functions over groups of any size.

A standard window sorts each group in one task, so a placeholder vehicle ID or one very large feed stalls the
job. `scan` splits each group into blocks along its sort order, repartitions the rows by block, and then:

1. evaluates the window within each block;
2. aggregates each block to one summary row, and evaluates the window over each group's summaries;
3. joins the carryover from other blocks back to each block's rows, without reshuffling them.

The result matches a standard window, and no task processes more than one block or one group's summaries at a time.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

BLOCK_SECONDS = 6 * 3600

Aggregate = Callable[[str], Column]

# Functions that merge a block's local result with its carryover, by aggregate. Either value may be null.
_MERGE = {
    None: coalesce,
    F.sum: lambda local, carryover: coalesce(local + carryover, local, carryover),
    F.min: least,
    F.max: greatest,
}

# Feed keys are long and share a prefix. Sorting by a hash first avoids most full key comparisons.
BLOCK_KEY = ["_digest", "_block"]


class WindowFrame(Enum):
    """The rows of a group that a window includes, relative to the current row."""

    BEFORE = auto()
    THROUGH = auto()
    AFTER = auto()
    ALL = auto()


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregation over a window frame. If `aggregate` is None, selects the nearest non-null value."""

    value: Column | str
    reach: WindowFrame
    aggregate: Aggregate | None = None

    def within_block(self, name: str, window: WindowSpec) -> Column:
        if self.reach is WindowFrame.ALL:
            return lit(None)
        return self._over(name, window, 0 if self.reach is WindowFrame.THROUGH else -1)

    def summarize(self, name: str, sort_key: Column) -> Column:
        if self.aggregate:
            return self.aggregate(name)
        boundary_fn = min_by if self.reach is WindowFrame.AFTER else max_by
        return boundary_fn(name, when(isnotnull(name), sort_key))

    def between_blocks(self, name: str, window: WindowSpec) -> Column:
        return self._over(
            name,
            window,
            Window.unboundedFollowing if self.reach is WindowFrame.ALL else -1,
        )

    def _over(self, name: str, window: WindowSpec, frame_end: int) -> Column:
        if self.aggregate:
            return self.aggregate(name).over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )
        return expr(
            f"{'lead' if self.reach is WindowFrame.AFTER else 'lag'}(`{name}`) IGNORE NULLS"
        ).over(window)


def previous(value: Column | str) -> WindowAggregate:
    """Select the last non-null value before the current row."""
    return WindowAggregate(value, WindowFrame.BEFORE)


def following(value: Column | str) -> WindowAggregate:
    """Select the first non-null value after the current row."""
    return WindowAggregate(value, WindowFrame.AFTER)


def before(aggregate: Aggregate, value: Column | str) -> WindowAggregate:
    """Apply `F.sum`, `F.min` or `F.max` over all preceding rows, excluding the current row."""
    return WindowAggregate(value, WindowFrame.BEFORE, aggregate)


def running_aggregate(aggregate: Aggregate, value: Column | str) -> WindowAggregate:
    """Apply `F.sum`, `F.min` or `F.max` over all preceding rows and the current row."""
    return WindowAggregate(value, WindowFrame.THROUGH, aggregate)


def group_aggregate(aggregate: Aggregate, value: Column | str) -> WindowAggregate:
    """Apply `F.sum`, `F.min` or `F.max` over the entire group."""
    return WindowAggregate(value, WindowFrame.ALL, aggregate)


def row_number() -> WindowAggregate:
    """Number the rows within each group, starting at 1."""
    return running_aggregate(F.sum, lit(1))


def time_block(seconds_col: str) -> Column:
    """Return the block number for a column measured in seconds."""
    return floor(col(seconds_col) / BLOCK_SECONDS)


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    window_aggs: Mapping[str, WindowAggregate],
    block: Column | None = None,
    keep_blocks: bool = False,
) -> DataFrame:
    """Add one column per window aggregate, partitioned by `keys` and sorted ascending by `order_by`.

    `block` must be non-decreasing in sort order. By default it is derived from the first sort column, in seconds.
    `keep_blocks` retains the `BLOCK_KEY` columns, so that a subsequent window within blocks needs no shuffle.
    """
    # Wrap the keys in a struct to make the join null-safe, matching window partitioning semantics.
    block_struct = struct(
        (time_block(order_by[0]) if block is None else block).alias("_number"), *keys
    )
    blocks = (
        df.withColumns({"_digest": xxhash64(block_struct), "_block": block_struct})
        .drop(*keys)
        .repartition(*BLOCK_KEY)
        .withColumns({name: _to_column(agg.value) for name, agg in window_aggs.items()})
    )
    window = Window.partitionBy(*BLOCK_KEY).orderBy(*order_by)
    local_results = blocks.withColumns(
        {name: agg.within_block(name, window) for name, agg in window_aggs.items()}
    )
    return local_results.join(
        _block_carryover(blocks, keys, order_by, window_aggs).hint("merge"), BLOCK_KEY
    ).select(
        *[f"_block.{name}" if name in keys else name for name in df.columns],
        *[
            _MERGE[agg.aggregate](col(name), col(f"_from_{name}")).alias(name)
            for name, agg in window_aggs.items()
        ],
        *(BLOCK_KEY if keep_blocks else ()),
    )


def _block_carryover(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    window_aggs: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Return one row per block, with each aggregate evaluated over the blocks in its window frame."""
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    window = Window.partitionBy(*[f"_block.{name}" for name in keys]).orderBy(
        "_block._number"
    )
    return (
        blocks.groupBy(*BLOCK_KEY)
        .agg(
            *[
                agg.summarize(name, sort_key).alias(name)
                for name, agg in window_aggs.items()
            ]
        )
        .select(
            *BLOCK_KEY,
            *[
                agg.between_blocks(name, window).alias(f"_from_{name}")
                for name, agg in window_aggs.items()
            ],
        )
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
