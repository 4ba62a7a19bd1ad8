"""Detection of hot keys, which have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, xxhash64

HOT_KEY_MIN_ROWS = 50_000

# Any key outside the top 1,000 accounts for under 0.1% of the rows and gets no skew handling.
MAX_TRACKED_KEYS = 1000

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLED_PER_HOT_KEY = 100


def sample_fraction(hot_rows: int = HOT_KEY_MIN_ROWS) -> float:
    """Return the fraction of rows to sample for hot key detection."""
    return min(1.0, _SAMPLED_PER_HOT_KEY / hot_rows)


def hot_key_predicate(
    df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_KEY_MIN_ROWS
) -> Column | None:
    """Return a predicate matching keys with roughly `hot_rows` rows or more, or None if there are none.

    Runs one job that shuffles only the key hashes of a small sample. The predicate affects the choice of plan but
    never the result, so sampling error, hash collisions and late-arriving data are harmless.
    """
    key_hash = xxhash64(*keys)
    fraction = sample_fraction(hot_rows)
    hot_keys = (
        df.select(key_hash.alias("digest"))
        .sample(fraction, seed=0)
        .groupBy("digest")
        .count()
        .filter(col("count") > hot_rows * fraction)
        .orderBy(desc("count"))
        .take(MAX_TRACKED_KEYS)
    )
    return key_hash.isin([row.digest for row in hot_keys]) if hot_keys else None
