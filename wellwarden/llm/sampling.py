"""Deterministic hash-based sampling that is stable across partitionings and task retries."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, shiftrightunsigned, xxhash64


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / 2.0**52


def bounded_sample(df: DataFrame, key: str, limit: int, salt: str) -> DataFrame:
    """Return up to ``limit`` rows with the lowest key hashes. Each ``salt`` gives a different hash order.

    Rows that are almost certain to fall outside the sample are filtered out first, so the tasks emit little more
    than ``limit`` rows in total, regardless of the number of tasks.
    """
    draw = uniform(lit(salt), key)
    oversample_fraction = (limit + 8 * math.sqrt(limit) + 32) / max(df.count(), 1)
    return df.filter(draw < oversample_fraction).orderBy(draw).limit(limit)


def sample_documents(
    docs: DataFrame, candidates: DataFrame, key: str, limit: int, salt: str
) -> DataFrame:
    """Join ``docs`` to a sample of at most ``limit`` rows of ``candidates``, broadcast to avoid shuffling the text."""
    return docs.join(
        broadcast(bounded_sample(candidates.dropna(subset=key), key, limit, salt)), key
    )
