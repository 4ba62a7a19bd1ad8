"""Helpers for partitioning by span: the day range in which new input could change a partition's rows.

This enables partition pruning: a batch determines which stored rows to read from the directory names alone.
"""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, floor

from timepoint.functions.clock import SECONDS_PER_DAY
from timepoint.sources.tables import PartitionedTable

OPEN_END = 2**31 - 1


def day_number(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to whole days since 1970-01-01 UTC."""
    return floor(epoch_seconds / SECONDS_PER_DAY)


def span_name(first_day: Column, last_day: Column) -> Column:
    """Format an inclusive day range as a `span` partition value."""
    return concat_ws("_", first_day, last_day)


def days_of(partition: str) -> tuple[str, range]:
    """Parse a path such as bucket=0/day=20522 or bucket=0/span=20522_20523 into its bucket directory and day range."""
    bucket, _, days = partition.partition("/")
    bounds = days.partition("=")[2].split("_")
    return bucket, range(int(bounds[0]), int(bounds[-1]) + 1)


def find_overlapping_partitions(
    table: PartitionedTable, updated_partitions: Iterable[str]
) -> list[str]:
    """List the table's partitions whose span includes an updated day in the same bucket."""
    days_by_bucket = defaultdict(list)
    for bucket, (day,) in map(days_of, updated_partitions):
        days_by_bucket[bucket].append(day)
    partitions = (
        (name, *days_of(name))
        for bucket in days_by_bucket
        for name in table.partitions(bucket)
    )
    return [
        name
        for name, bucket, span in partitions
        if any(day in span for day in days_by_bucket[bucket])
    ]
