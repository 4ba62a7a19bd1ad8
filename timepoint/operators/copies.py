"""Ranking, counting and removing duplicate rows by key. Null keys compare as equal."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    size,
    substring,
)

from timepoint.operators.scan import group_aggregate, row_number, scan
from timepoint.operators.skew import HOT_KEY_MIN_ROWS, hot_key_predicate

# IDs are hexadecimal hashes, so a prefix of this length splits a hot key evenly into 65,536 blocks.
BLOCK_DIGITS = 4


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`.

    Spark also applies the limit on the map side, so each task shuffles at most one row per key.
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_num).filter(col("_place") == 1).drop("_place")


def rank_duplicates(
    df: DataFrame, keys: Sequence[str], id_col: str, hot_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Add `copy_no`, the row number within each key by ascending `id_col`, and `copy_count`, the key's row count.

    Rows with the same key are adjacent in the output. Keys with more than `hot_rows` rows are split across tasks.
    """
    is_hot = hot_key_predicate(df, keys, hot_rows)
    if is_hot is None:
        return _rank_with_window(df, keys, id_col)
    window_aggs = {
        "copy_no": row_number(),
        "copy_count": group_aggregate(F.sum, lit(1)),
    }
    hot_ranked = scan(
        df.filter(is_hot),
        keys,
        [id_col],
        window_aggs,
        block=substring(id_col, 1, BLOCK_DIGITS),
    )
    return _rank_with_window(df.filter(~is_hot), keys, id_col).unionByName(
        hot_ranked.orderBy(*keys, "copy_no")
    )


def count_distinct_in_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    distinct_cols: Mapping[str, str],
    hot_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Return `copy_count` and a distinct count of each column in `distinct_cols` for every duplicated key.

    Spark shuffles every row once per distinct count, which only pays off for hot keys. The remaining keys have
    at most `hot_rows` rows, so they are shuffled once and counted within their partition.
    """

    def aggregate_counts(
        subset: DataFrame, distinct_fn: Callable[[str], Column]
    ) -> DataFrame:
        counts = [
            distinct_fn(column).cast("bigint").alias(name)
            for name, column in distinct_cols.items()
        ]
        return (
            subset.groupBy(*keys)
            .agg(count("*").alias("copy_count"), *counts)
            .filter("copy_count > 1")
        )

    is_hot = hot_key_predicate(df, keys, hot_rows)
    non_hot_df = df if is_hot is None else df.filter(~is_hot)
    non_hot_counts = aggregate_counts(
        non_hot_df.repartition(*keys), lambda column: size(collect_set(column))
    )
    return (
        non_hot_counts
        if is_hot is None
        else non_hot_counts.unionByName(
            aggregate_counts(df.filter(is_hot), count_distinct)
        )
    )


def _rank_with_window(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(id_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "copy_no": F.row_number().over(window).cast("bigint"),
            "copy_count": count("*").over(full_window),
        }
    )
