"""Tests that every query with reference SQL matches the result of running that SQL in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.comparison import assert_matches_sql
from wellwarden import queries

CATALOG = queries.catalog()
QUERIES_WITH_SPEC = [
    name for name, query in CATALOG.items() if queries.get_reference_sql(query)
]

# Queries that write, collect or divide, and could therefore fail on empty input.
EMPTY_INPUT_QUERIES = [
    "ingest_failure_log",
    "kpis_by_asset_day",
    "monthly_kpi_rollup",
    "kpi_page_requests",
    "kpi_summary",
    "dashboard_headline",
    "dashboard_table",
    "asset_loss_pareto",
    "run_declared_rules",
    "publish_if_valid",
    "refresh_gold_incremental",
    "backfill_gold_range",
    "common_cause_groups",
    "stream_resume",
    "stream_live_kpis",
    "stream_reporting_sessions",
    "stream_status_changes",
    "stream_failure_confirmation",
    "stream_unexplained_down",
    "stream_work_order_history",
    "revise_gold_downtime",
    "run_suite_files",
]

CASES = [
    (name, dataset) for dataset in ("awkward", "fleet") for name in QUERIES_WITH_SPEC
]
CASES += [(name, "empty") for name in EMPTY_INPUT_QUERIES]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield a future per selected case. Cases run concurrently, as one query on small data leaves most cores idle."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(
            CATALOG[name](spark, data_dir),
            queries.get_reference_sql(CATALOG[name]),
            data_dir,
        )

    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(compare, case[0], request.getfixturevalue(case[1]))
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()


def test_every_query_has_docstring():
    assert [name for name, query in CATALOG.items() if not query.__doc__] == []
