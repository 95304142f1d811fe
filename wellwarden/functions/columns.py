"""Small helpers for building columns."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, struct


def named_struct(**fields: Column) -> Column:
    """Build a struct column, using the keyword names as field names."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def pushdown_barrier(value: Column) -> Column:
    """Wrap an expression in a single-row generator to block predicate pushdown.

    Spark inlines a column's expression into every filter on it. It cannot inline through a generator, so an expensive
    expression is evaluated once per row regardless of how many predicates reference the result.
    """
    return explode(array(value))
