"""Test that each named query exactly matches its reference SQL result, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loglake.plans.catalog import expected_sql, named_queries
from tests.builders import write_edge_case_capture, write_capture
from tests.comparison import assert_same_table, run_sql

QUERIES = named_queries()


@pytest.fixture(scope="module")
def captures(data_root, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": str(data_root / "sf0.001"),
        "awkward": write_edge_case_capture(tmp_path_factory.mktemp("awkward")),
        "empty": write_capture(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, captures):
    """Yield futures for the selected queries, run concurrently as they mostly wait on small inputs."""

    def run_query(capture: str, name: str):
        return QUERIES[name](spark, captures[capture]).toArrow()

    cases = [
        (item.callspec.params["capture"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("capture", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if expected_sql(name)])
def test_query_matches_reference_sql(results, captures, capture, name):
    expected = run_sql(captures[capture], expected_sql(name))
    assert_same_table(results[capture, name].result(), expected)


@pytest.mark.parametrize("capture", ["empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if not expected_sql(name)])
def test_query_without_reference_sql_handles_empty_tables(results, capture, name):
    row_count = results[capture, name].result().num_rows
    assert row_count == (168 if name == "hourly_traffic_forecast" else 0)
