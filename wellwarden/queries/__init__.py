"""Named queries. Each runs one job or analysis on a dataset directory and is called as ``query(spark, data_dir)``.

Dates and other parameters are optional keyword arguments. Queries that write output use a new scratch directory and
return the data read back from it.

A constant named after a query, such as ``KPI_SUMMARY_SQL``, holds the equivalent DuckDB SQL over the dataset's
tables. Tests use it as the reference implementation; the library never runs it.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = [
    "ingestion",
    "gold",
    "serving",
    "quality",
    "feeds",
    "upkeep",
    "maintenance",
    "failures",
    "streams",
    "predictions",
]


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
