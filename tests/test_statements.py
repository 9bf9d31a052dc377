"""Compare each query that has reference SQL against it on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import QUERIES, STATEMENTS, assert_same_rows, run_sql


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield futures of (actual, expected) rows for each selected query and data directory.

    Query planning dominates the runtime on such small data, so queries run concurrently.
    """

    def run(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow(), run_sql(
            STATEMENTS[name], data_dir
        )

    tests = (item for item in request.session.items if item.module is request.module)
    names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: [pool.submit(run, name, folder) for folder in data_dirs] for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, name):
    for future in results[name]:
        assert_same_rows(*future.result())
