"""Tests for pagination, summaries and rankings of stored KPIs."""

from datetime import date

import pytest

from tests.comparison import assert_rows_equal, collect_rows
from tests.made_up import table
from wellwarden import schemas
from wellwarden.operators import paging, reports

FIRST = date(2025, 1, 1)
SECOND = date(2025, 1, 2)
THIRD = date(2025, 1, 3)
SORTED_PAGE_KEYS = [
    ("B", None),
    ("A", THIRD),
    ("A", SECOND),
    ("a", SECOND),
    (None, SECOND),
    ("A", FIRST),
]

# Each case is (filters, indices of the expected rows in ``SORTED_PAGE_KEYS``).
PAGINATION_CASES = [
    ({}, [0, 1, 2, 3, 4, 5]),
    ({"asset_id": ""}, [0, 1, 2, 3, 4, 5]),
    ({"limit": 2}, [0, 1]),
    ({"asset_id": "A"}, [1, 2, 5]),
    ({"asset_id": "A' OR '1'='1"}, []),
    ({"start": SECOND}, [1, 2, 3, 4]),
    ({"asset_id": "A", "end": SECOND}, [2, 5]),
    ({"start": SECOND, "end": SECOND}, [2, 3, 4]),
    ({"start": THIRD, "end": FIRST}, []),
]


@pytest.fixture
def stored(spark):
    return table(spark, schemas.GOLD, SORTED_PAGE_KEYS[::-1])


def make_expected_page(indices):
    return [
        (position, *SORTED_PAGE_KEYS[index])
        for position, index in enumerate(indices, 1)
    ]


@pytest.mark.parametrize("filters, places", PAGINATION_CASES)
def test_kpi_page_filters_and_sorts_rows(stored, filters, places):
    assert collect_rows(
        reports.kpi_page(stored, **filters).select("position", *schemas.KPI_KEY)
    ) == make_expected_page(places)


@pytest.mark.parametrize("limit", [-1, 0, 5001])
def test_kpi_page_rejects_out_of_range_limit(stored, limit):
    with pytest.raises(ValueError, match="from 1 to 5000"):
        reports.kpi_page(stored, limit=limit)


def test_batch_pagination_matches_individual_pages(spark, stored):
    request_rows = [
        (i, *map(case[0].get, ["limit", "asset_id", "start", "end"]))
        for i, case in enumerate(PAGINATION_CASES)
    ]
    requests = table(spark, schemas.KPI_REQUESTS, [*request_rows, (-1, 0), (-2, 5001)])
    pages = paging.paginate_requests(requests, stored).select(
        "request_id", "position", *schemas.KPI_KEY
    )
    assert_rows_equal(
        pages,
        [
            (i, *row)
            for i, (_, indices) in enumerate(PAGINATION_CASES)
            for row in make_expected_page(indices)
        ],
    )
    assert_rows_equal(
        paging.rejected_requests(requests).select("request_id"), [(-1,), (-2,)]
    )


def test_dashboard_sorts_null_dates_last(stored):
    assert_rows_equal(
        reports.kpi_table(stored).select("position", *schemas.KPI_KEY),
        make_expected_page([1, 2, 3, 4, 5, 0]),
    )


def test_summaries_handle_empty_input_and_null_metrics(spark, stored):
    empty_df = table(spark, schemas.GOLD, [])
    assert (
        collect_rows(reports.kpi_summary(empty_df))
        == collect_rows(reports.kpi_summary(stored))
        == [(0.0, 0.0, 0.0)]
    )
    assert collect_rows(reports.headline_metrics(stored)) == [(6, 0.0, None)]
    assert collect_rows(reports.headline_metrics(empty_df)) == []


def test_equal_losses_tie_despite_floating_point_error(spark):
    losses = [("B", 0.1, 90.0), ("B", 0.2, 100.0), ("A", 0.3, 80.0), ("C", 7.0, 50.0)]
    gold = table(
        spark,
        "asset_id string, production_loss_bbl double, availability_pct double",
        losses,
    )
    assert collect_rows(reports.top_loss_assets(gold, 2)) == [
        (1, "C", 7.0, 50.0),
        (2, "A", 0.3, 80.0),
    ]
