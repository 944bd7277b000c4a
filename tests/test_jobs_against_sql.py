"""Check that each job with a reference SQL query matches that query's result in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from ledgermill.catalog import has_sql, jobs, load_sql
from tests.odd_tables import build_edge_case_tables
from tests.samples import write_tables
from tests.support import assert_same_rows, query_sql

JOB_NAMES = [name for name in jobs() if has_sql(name)]


@pytest.fixture(scope="module")
def sources(spark, data_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "odd": write_tables(tmp_path_factory.mktemp("odd"), **build_edge_case_tables()),
        "generated": str(data_dir / "sf0.001"),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(
    request, spark, sources
) -> Iterator[dict[tuple[str, str], Future[pa.Table]]]:
    """Run the selected test cases concurrently, since each uses only about one core."""

    def run_job(name: str, tables: str) -> pa.Table:
        return jobs()[name](spark, sources[tables]).toArrow()

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOB_NAMES)
@pytest.mark.parametrize("tables", ["odd", "generated", "empty"])
def test_job_matches_reference_sql(results, sources, tables, name):
    assert_same_rows(
        results[name, tables].result(), query_sql(load_sql(name), sources[tables])
    )
