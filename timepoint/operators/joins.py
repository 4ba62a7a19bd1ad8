"""Lookup joins and time-based joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    last,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from timepoint.operators.skew import HOT_KEY_MIN_ROWS, hot_key_predicate
from timepoint.session import estimate_size_bytes

BROADCAST_BYTES = 64 * 2**20

# Per-row hash table overhead, excluding column data.
_ROW_BYTES = 24
# Spark's size estimates are loose upper bounds, so only pre-check the row count above this multiple of the limit.
_OVERSIZE_FACTOR = 16

# Number of salt values per core for each hot key.
_SALTS_PER_CORE = 4


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
    hot_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Join a large `df` to a `lookup` with few rows per key, using an inner, left, semi or anti join.

    The lookup is broadcast only if its measured size fits in `broadcast_bytes`. Otherwise a sort-merge join is
    used, salting the hot keys of `df` and replicating only the lookup rows for those keys.
    """
    if _fits_broadcast_limit(lookup, broadcast_bytes):
        return df.join(broadcast(lookup), list(keys), how)
    is_hot = hot_key_predicate(df, keys, hot_rows)
    if is_hot is None:
        return df.join(lookup.hint("merge"), list(keys), how)
    num_salts = when(
        is_hot, _SALTS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    ).otherwise(1)
    salted = df.withColumn("_salt", pmod(F.hash(*df.columns), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _fits_broadcast_limit(lookup: DataFrame, max_bytes: int) -> bool:
    """Return whether the lookup's measured size is within `max_bytes`.

    Skips the full scan if Spark's estimate is far above the limit and the row count alone proves it too large.
    """
    if (
        estimate_size_bytes(lookup) > _OVERSIZE_FACTOR * max_bytes
        and not lookup.select().offset(max_bytes // _ROW_BYTES).isEmpty()
    ):
        return False
    size_exprs = [str(_ROW_BYTES + 8 * len(lookup.columns))]
    for name, dtype in lookup.dtypes:
        if dtype in ("string", "binary") or "<" in dtype:
            value_expr = f"to_json(`{name}`)" if "<" in dtype else f"`{name}`"
            size_exprs.append(f"coalesce(octet_length({value_expr}), 0)")
    return (
        lookup.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
    ) <= max_bytes


def join_asof(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
    max_age_s: int,
) -> DataFrame:
    """Join each row to the latest event with the same key that is 0 to `max_age_s` seconds old.

    `events` must be unique per key and second; unmatched rows get nulls. Both sides are unioned and sorted
    within short time buckets, and events near the end of a bucket are replicated into the next. This avoids
    generating candidate pairs and spreads a hot key across as many tasks as it has buckets.
    """
    bucket_s = 4 * (max_age_s + 1)
    event_cols = [name for name in events.columns if name not in keys]
    buckets = sequence(
        floor(col(event_time_col) / bucket_s),
        floor((col(event_time_col) + max_age_s) / bucket_s),
    )
    right = events.select(
        *keys,
        col(event_time_col).alias(time_col),
        struct(*event_cols).alias("_event"),
        explode(buckets).alias("_stretch"),
        lit(False).alias("_asks"),
    )
    left = df.withColumns(
        {"_stretch": floor(col(time_col) / bucket_s), "_asks": lit(True)}
    )
    running_window = (
        Window.partitionBy("_stretch", *keys)
        .orderBy(time_col, "_asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    event = col("_event")
    is_fresh = event[event_time_col] >= col(time_col) - max_age_s
    return (
        left.unionByName(right, allowMissingColumns=True)
        .withColumn("_event", last("_event", ignorenulls=True).over(running_window))
        .filter("_asks")
        .select(
            *df.columns,
            *[when(is_fresh, event[name]).alias(name) for name in event_cols],
        )
    )


def join_within_tolerance(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
    tolerance_s: int,
) -> DataFrame:
    """Left-join each row to the events with the same key within `tolerance_s` seconds in either direction.

    `events` must be unique per key and second, so each row is compared with at most 4 * `tolerance_s` + 1
    events, regardless of the length of the key's history.
    """
    bucket_s = 2 * tolerance_s + 1
    event_time = col(event_time_col)
    buckets = sequence(
        floor((event_time - tolerance_s) / bucket_s),
        floor((event_time + tolerance_s) / bucket_s),
    )
    right = events.withColumn("_stretch", explode(buckets)).alias("offer")
    left = df.withColumn("_stretch", floor(col(time_col) / bucket_s)).alias("ask")
    key_conditions = [
        col(f"ask.{name}") == col(f"offer.{name}") for name in (*keys, "_stretch")
    ]
    return left.join(
        right,
        [*key_conditions, F.abs(event_time - col(time_col)) <= tolerance_s],
        "left",
    ).select(
        *[f"ask.{name}" for name in df.columns],
        *[name for name in events.columns if name not in keys],
    )
