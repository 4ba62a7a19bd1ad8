"""Tests for every query on typical, edge-case and empty tables, against its reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_reference_sql, to_arrow
from timepoint.definitions import get_reference_sql
from timepoint.registry import all_queries

QUERIES = all_queries()


@pytest.fixture(scope="module", params=["small", "awkward", "empty"])
def outcomes(request):
    """Yield a future for each selected query's check. Checks run concurrently because planning dominates runtime."""
    extract = request.getfixturevalue(request.param)

    def check_query(query) -> None:
        result_df = query(extract.spark, extract.folder)
        if get_reference_sql(query):
            assert_matches_reference_sql(result_df, query, extract.folder)
        else:
            assert to_arrow(result_df).num_rows == 0 or request.param != "empty"

    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(check_query, query)
            for name, query in QUERIES.items()
            if name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name):
    outcomes[name].result()
