"""Tests that exported JSON responses match the KPI pages and summary."""

import json
from collections import defaultdict
from datetime import date

import pytest

from tests.comparison import run_sql
from wellwarden import schemas
from wellwarden.queries import serving


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
def test_exports_response_for_each_request_and_summary(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    items_by_request = defaultdict(list)
    for request_id, _, *row in run_sql(
        f"FROM ({serving.KPI_PAGE_REQUESTS_SQL}) ORDER BY 1, 2", data_dir
    ).fetchall():
        values = (str(value) if isinstance(value, date) else value for value in row)
        items_by_request[request_id].append(dict(zip(schemas.GOLD.names, values)))
    limits = dict(
        run_sql(
            "SELECT request_id, coalesce(row_limit, 100) FROM kpi_requests", data_dir
        ).fetchall()
    )

    *pages, summary = (
        serving.export_kpi_responses(spark, data_dir)
        .orderBy("kind", "request_id")
        .collect()
    )
    assert [page.request_id for page in pages] == sorted(limits)
    for page in pages:
        body, expected = json.loads(page.body), items_by_request[page.request_id]
        assert page.accepted == (1 <= limits[page.request_id] <= 5000)
        if page.accepted:
            assert (body, page.item_count) == (
                {"count": len(expected), "items": expected},
                len(expected),
            )
            assert page.loss_bbl == pytest.approx(
                sum(item["production_loss_bbl"] or 0 for item in expected)
            )
        else:
            assert (list(body), page.item_count, page.loss_bbl) == (
                ["detail"],
                None,
                None,
            )

    totals = serving.kpi_summary(spark, data_dir).first()
    assert json.loads(summary.body) == totals.asDict()
    assert (*summary[:3], *summary[4:]) == (
        "summary",
        None,
        True,
        None,
        totals.total_production_loss_bbl,
    )
