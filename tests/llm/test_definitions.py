"""Test corpus queries that can be expressed in SQL against their reference SQL."""

import duckdb
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, to_tuples
from timepoint.definitions import get_reference_sql
from timepoint.llm import queries


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.substring_dedup]
)
def test_query_matches_reference_sql(spark, medium, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{medium.folder}/{name}.parquet'"
        )
    expected = pa.table(connection.sql(get_reference_sql(query).sql))
    actual = query(spark, medium.folder).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(to_tuples(actual), to_tuples(expected))
