"""Test the analyses against hand-calculated results to catch logic errors shared with their reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_rows_equal
from tests.hand_worked import CASES
from tests.made_up import write_dataset
from wellwarden import queries


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected cases in a thread pool and yield their futures, keyed by query name."""
    catalog = queries.catalog()
    base_dir = tmp_path_factory.mktemp("hand_worked")

    def run_case(name):
        tables, expected = CASES[name]
        assert_rows_equal(
            catalog[name](spark, write_dataset(base_dir / name, **tables)), expected
        )

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_case, name) for name in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_calculated_result(outcomes, name):
    outcomes[name].result()
