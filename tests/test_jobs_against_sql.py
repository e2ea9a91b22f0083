"""Tests that every job with a reference SQL statement returns the same rows as that statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyloom.cli import BATCH_JOBS
from tallyloom.plans.statements import STATEMENT_FILES, load_statement
from tests.comparing import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(
    request, spark, medium_dir, awkward_dir, empty_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a comparison future per selected test. Planning dominates small jobs, so they run in threads."""
    data_dirs = {"ordinary": medium_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare(name: str, tables: str) -> None:
        assert_matches_sql(
            BATCH_JOBS[name](spark, data_dirs[tables]),
            load_statement(name),
            data_dirs[tables],
        )

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(8) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["ordinary", "awkward", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in BATCH_JOBS if name in STATEMENT_FILES]
)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
