"""Tests for the Spark catalog and JDBC serving tables. Derby runs in memory inside Spark's JVM."""

import os
import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparison import assert_rows_equal, get_query_plan
from tests.made_up import table
from wellwarden import schemas
from wellwarden.operators import reports
from wellwarden.plans import publishing
from wellwarden.queries import serving as queries
from wellwarden.sources import layers
from wellwarden.sources.serving import CatalogTable, DatabaseTable

KPIS = [
    ("it's", date(2025, 4, 21), 1395.0, 45.0, 45.0, 96.88, 60.0, 1, 1, 24),
    ("Q", date(2025, 4, 22), 0.0, 0.0, 0.0, None, 0.0, 0, 0, 2**40),
]


def catalog_table(spark, folder):
    return CatalogTable(spark, f"kpis_{uuid.uuid4().hex}", str(folder / "served"))


def database_table(spark, _):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return DatabaseTable(
        spark,
        url,
        options={"createTableColumnTypes": "asset_id VARCHAR(200)"},
        connections=2,
    )


@pytest.fixture(params=[catalog_table, database_table])
def served(request, spark, tmp_path):
    return request.param(spark, tmp_path)


@pytest.fixture
def gold_path(spark, tmp_path):
    layers.gold(spark, str(tmp_path / "gold")).replace(table(spark, schemas.GOLD, KPIS))
    return str(tmp_path / "gold")


def test_load_overwrites_table_and_returns_row_count(spark, served, gold_path):
    served.replace(table(spark, schemas.GOLD, [("stale", date(2020, 1, 1))]))
    assert publishing.load_serving_table(gold_path, served) == 2
    assert_rows_equal(served.read(), KPIS)
    assert_rows_equal(reports.kpi_page(served.read(), "it's"), [(1, *KPIS[0])])


def test_dashboard_falls_back_when_serving_table_is_missing_or_empty(
    spark, served, gold_path
):
    def fetch_source_and_count(path):
        source, df = publishing.fetch_dashboard(served, path)
        return source, df.count()

    assert fetch_source_and_count(gold_path) == ("fallback", 2)
    served.replace(table(spark, schemas.GOLD, []))
    assert fetch_source_and_count(gold_path) == ("fallback", 2)
    assert fetch_source_and_count(f"{gold_path}-missing") == (None, 0)
    served.replace(table(spark, schemas.GOLD, KPIS[:1]))
    assert fetch_source_and_count(gold_path) == ("serving", 1)


def test_filters_are_pushed_down_to_database(spark, tmp_path):
    serving_table = database_table(spark, tmp_path)
    serving_table.replace(table(spark, schemas.GOLD, KPIS))
    plan = get_query_plan(
        reports.kpi_page(serving_table.read(), "Q", start=date(2025, 4, 22))
    )
    assert (
        "EqualTo(asset_id,Q)" in plan
        and "GreaterThanOrEqual(event_date,2025-04-22)" in plan
    )


def test_load_is_retried_after_duplicate_inserts(spark, tmp_path, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, url, name, mode, options):
        monkeypatch.undo()
        original_jdbc(writer, url, name, mode, options)
        original_jdbc(writer, url, name, "append", options)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    serving_table = database_table(spark, tmp_path)
    serving_table.replace(table(spark, schemas.GOLD, KPIS))
    assert_rows_equal(serving_table.read(), KPIS)


@pytest.mark.parametrize("spelling", [os.path.abspath, os.path.relpath])
def test_unregistered_catalog_table_reads_existing_files(spark, tmp_path, spelling):
    folder = Path(spelling(tmp_path))
    catalog_table(spark, folder).replace(table(spark, schemas.GOLD, KPIS))
    assert_rows_equal(catalog_table(spark, folder).read(), KPIS)


@pytest.mark.parametrize(
    "name", ["", "1st", "kpis; DROP TABLE kpis", "other.kpis", "kpis\n", "kpí"]
)
def test_invalid_table_names_are_rejected(spark, name):
    with pytest.raises(ValueError, match="does not match"):
        CatalogTable(spark, name)
    with pytest.raises(ValueError, match="does not match"):
        DatabaseTable(spark, "jdbc:derby:memory:unused", name)


def test_queries_filter_by_asset_and_reject_unsafe_table_name(spark, awkward):
    assert_rows_equal(
        queries.filter_by_asset(spark, awkward, asset_id="pmp-1")
        .select("asset_id")
        .distinct(),
        [("pmp-1",)],
    )
    with pytest.raises(ValueError, match="does not match"):
        queries.kpi_page(spark, awkward, table="kpis; --")
