"""Compare every query that has reference SQL with the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sunward.cli import get_named_queries
from sunward.queries.expected import build_expected_sql, find_sql_files
from tests.comparison import assert_matches_sql, data_dir
from tests.messy_tables import write_messy_tables

QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if name in find_sql_files()
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    """Yield futures for the selected comparisons, run concurrently because one small query leaves most cores idle."""
    input_dirs = {
        "sample": data_dir("sf0.01"),
        "messy": write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1),
    }

    def compare(name, tables):
        assert_matches_sql(
            QUERIES[name](spark, input_dirs[tables]),
            build_expected_sql(name),
            input_dirs[tables],
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "messy"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
