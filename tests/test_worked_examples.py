"""Tests that each job matches the hand-calculated output of its worked example."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from ledgermill.catalog import jobs
from tests.examples import Example, hedera, operations, stellar, xrp
from tests.samples import write_tables
from tests.support import to_sorted_tuples

EXAMPLES = [
    example
    for module in (hedera, stellar, xrp, operations)
    for example in module.EXAMPLES
]


@pytest.fixture(scope="module")
def results(
    request, spark, tmp_path_factory
) -> Iterator[dict[str, Future[list[tuple]]]]:
    """Run the selected examples concurrently, since each uses only about one core."""
    examples_dir = tmp_path_factory.mktemp("examples")

    def run_example(example: Example) -> list[tuple]:
        result_df = jobs()[example.job](
            spark, write_tables(examples_dir / example.job, **example.tables)
        )
        return to_sorted_tuples(
            result_df.filter(example.among), *example.columns.split()
        )

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    examples = [item.callspec.params["example"] for item in selected_items]
    pool = ThreadPoolExecutor(5)
    yield {example.job: pool.submit(run_example, example) for example in examples}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("example", EXAMPLES, ids=lambda example: example.job)
def test_job_returns_expected_rows(results, example):
    assert results[example.job].result() == example.expected
