"""Filter predicates for valid feed rows. All of them can be pushed down to the Parquet scan."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull

from timepoint.schemas import STOPPED_AT


def all_not_null(*col_names: str) -> Column:
    """Match rows where all the given columns are non-null."""
    return reduce(and_, map(isnotnull, col_names))


def all_positive(*col_names: str) -> Column:
    """Match rows where all the given epoch columns are positive. Feeds use both 0 and null for "unknown"."""
    return reduce(and_, [col(name) > 0 for name in col_names])


def is_at_stop() -> Column:
    """Match positions with STOPPED_AT status and a positive timestamp."""
    return (col("current_status") == STOPPED_AT) & all_positive("timestamp")
