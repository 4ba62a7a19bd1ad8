"""Validate raw positions against the constraints documented in the vehicle locations standard."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from timepoint.session import run_concurrently
from timepoint.sources.tables import replace_table


@dataclass(frozen=True)
class Rule:
    """A constraint on one column. The `holds` predicate evaluates to null where the rule does not apply."""

    name: str
    column: str
    holds: Callable[[Column], Column]

    def outcome(self) -> Column:
        return self.holds(col(self.column))


def _in_range(low: float, high: float = float("inf")) -> Callable[[Column], Column]:
    """Build an inclusive range predicate. NaN always fails because Spark orders it above infinity."""
    return lambda value: value.between(low, high)


# The standard's required fields, ranges and status codes.
RULES = (
    Rule("no_timestamp", "timestamp", isnotnull),
    Rule("no_vehicle", "vehicle_id", isnotnull),
    Rule("latitude", "latitude", _in_range(-90, 90)),
    Rule("longitude", "longitude", _in_range(-180, 180)),
    Rule("heading", "bearing", _in_range(0, 360)),
    Rule("speed", "speed", _in_range(0)),
    Rule("odometer", "odometer", _in_range(0)),
    Rule("stop_sequence", "current_stop_sequence", _in_range(1)),
    Rule("status", "current_status", _in_range(0, 2)),
)


def build_conformance_report(positions: DataFrame) -> DataFrame:
    """Count checked and failed rows per feed and rule in a single pass over the positions."""
    rule_counts = [
        struct(
            lit(rule.name).alias("rule"),
            count(rule.outcome()).alias("rows_checked"),
            count_if(~rule.outcome()).alias("rows_failed"),
        )
        for rule in RULES
    ]
    return (
        positions.groupBy("feed_base64")
        .agg(array(*rule_counts).alias("counts"))
        .select("feed_base64", inline("counts"))
        .withColumn("failure_rate", try_divide("rows_failed", "rows_checked"))
    )


def quarantine_invalid_positions(
    positions: DataFrame, accepted_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Split positions into accepted and quarantine tables, overwriting both, and return the stored tables.

    Quarantined rows keep all their columns and list every failed rule in `reasons`.
    """
    reasons = concat_ws(",", *[when(~rule.outcome(), rule.name) for rule in RULES])
    checked = positions.withColumn("reasons", reasons)
    is_valid = col("reasons") == ""
    tables = [
        (checked.filter(is_valid).drop("reasons"), accepted_path),
        (checked.filter(~is_valid), quarantine_path),
    ]
    accepted, quarantined = run_concurrently(
        positions.sparkSession, lambda table: replace_table(*table), tables
    )
    return accepted, quarantined
