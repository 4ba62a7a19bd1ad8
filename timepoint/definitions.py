"""Reference SQL implementations of the queries.

Most query modules have a sibling `sql` directory with one file per query, written for DuckDB against an extract's
tables. These files define each query's semantics without any scaling optimisations, and the tests compare the
Spark results against them.
"""

import inspect
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class Definition:
    """A query's reference SQL, and the output columns it omits because they have more than one valid value."""

    sql: str
    open_columns: tuple[str, ...]


def get_reference_sql(query: Callable) -> Definition | None:
    """Load the reference SQL for a query function, or return None if it has no SQL file."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    sql = path.read_text(encoding="utf-8")
    matches = re.findall(r"^-- Leaves out: (.+)$", sql, re.MULTILINE)
    return Definition(
        sql, tuple(column for match in matches for column in match.split(", "))
    )
