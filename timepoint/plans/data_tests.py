"""Declarative data quality tests for models. Failures are reported without dropping rows or blocking other tests."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from timepoint.plans.locations import PING_ID, PING_KEY


@dataclass(frozen=True)
class NotNull:
    """Counts one failure per null value in each column. All columns are tested in a single pass."""

    model: str
    columns: Sequence[str]
    name = "not_null"

    def run(self, df: DataFrame) -> DataFrame:
        null_counts = [
            struct(
                lit(column).alias("column_name"),
                count_if(isnull(column)).alias("failures"),
            )
            for column in self.columns
        ]
        summary = df.agg(
            count("*").alias("rows_tested"), array(*null_counts).alias("outcomes")
        )
        return summary.select("rows_tested", inline("outcomes"))


@dataclass(frozen=True)
class Unique:
    """Counts one failure per non-null value that appears more than once in the column."""

    model: str
    column: str
    name = "unique"

    def run(self, df: DataFrame) -> DataFrame:
        value_counts = df.groupBy(col(self.column).alias("value")).count()
        return value_counts.agg(
            lit(self.column).alias("column_name"),
            coalesce(F.sum("count"), lit(0)).alias("rows_tested"),
            count_if(col("value").isNotNull() & (col("count") > 1)).alias("failures"),
        )


DECLARED_TESTS = (
    NotNull("int_tides_vehicle_locations", (PING_ID, *PING_KEY)),
    Unique("fct_tides_vehicle_locations_quality", PING_ID),
    Unique("fct_tides_vehicle_locations", PING_ID),
)


def run_data_tests(
    load_model: Callable[[str], DataFrame],
    tests: Sequence[NotNull | Unique] = DECLARED_TESTS,
) -> DataFrame:
    """Run the tests and return one row per test and column.

    `load_model` resolves a model name to a DataFrame, as `spark.table` does after a build.
    """
    reports = [
        test.run(load_model(test.model)).select(
            lit(test.model).alias("model"),
            "column_name",
            lit(test.name).alias("test"),
            "rows_tested",
            "failures",
            (col("failures") == 0).alias("passed"),
        )
        for test in tests
    ]
    return reduce(DataFrame.unionByName, reports)
