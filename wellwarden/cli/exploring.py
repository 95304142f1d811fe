"""Commands that ingest a dataset and run named queries on it."""

import inspect
from datetime import date, datetime
from typing import get_args

from pyspark.sql import SparkSession

from wellwarden import queries
from wellwarden.cli.options import instant, show
from wellwarden.plans import landing
from wellwarden.sources import storage
from wellwarden.sources.dataset import Dataset


def land(
    spark: SparkSession,
    data: str,
    feed: str | None = None,
    orders: str | None = None,
    failures: str | None = None,
    kpis: str | None = None,
) -> None:
    """Ingest raw files into the dataset tables that the named queries read."""
    dataset = Dataset(spark, data)
    if feed:
        landing.land_feed(dataset, feed)
    if orders:
        landing.land_orders(dataset, orders)
    if failures:
        landing.land_failures(dataset, failures)
    if kpis:
        landing.land_kpis(dataset, kpis)


def list_queries() -> None:
    """List the named queries with their parameters."""
    for name, query_func in queries.catalog().items():
        defaults = ", ".join(
            f"{keyword}={default}"
            for keyword, default in (query_func.__kwdefaults__ or {}).items()
        )
        print(f"{name}({defaults})\n    {inspect.getdoc(query_func).splitlines()[0]}")


def query(
    spark: SparkSession,
    name: str,
    data: str,
    parameters: dict | None = None,
    output: str | None = None,
    limit: int = 20,
) -> None:
    """Run a named query on a dataset and write the result to a new Parquet directory, or show the first rows."""
    if name not in (catalog := queries.catalog()):
        raise ValueError(f"there is no query {name!r}; see list-queries")
    kwargs = {
        key: _coerce_parameter(catalog[name], key, value)
        for key, value in (parameters or {}).items()
    }
    result_df = catalog[name](
        spark, storage.require_exists(spark, data, "dataset"), **kwargs
    )
    if output:
        result_df.write.parquet(output)
    else:
        show(result_df, limit)


def _coerce_parameter(query_func: queries.Query, keyword: str, value: object) -> object:
    """Parse a string value if the parameter is annotated as a date or datetime, since JSON has neither type."""
    if keyword not in (query_func.__kwdefaults__ or {}):
        raise ValueError(
            f"{query_func.__name__} has no parameter {keyword!r}; see list-queries"
        )
    annotation = query_func.__annotations__[keyword]
    expected_types = get_args(annotation) or [annotation]
    if isinstance(value, str) and datetime in expected_types:
        return instant(value)
    if isinstance(value, str) and date in expected_types:
        return date.fromisoformat(value)
    return value


COMMANDS = [land, list_queries, query]
