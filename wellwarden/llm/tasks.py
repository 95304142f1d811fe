"""Helpers for applying Python functions to a column inside Spark tasks, in chunks of bounded size."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

MAX_CHUNK_LENGTH = 2**20


def encode_utf8(text_col: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary")


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode bytes to strings, substituting the replacement character for invalid UTF-8."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: StructType,
    chunk_length: int = MAX_CHUNK_LENGTH,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to chunks of a binary or array column.

    Only ``input_col`` is sent to Python. The UDF is wrapped in a generator expression, so filters on its output do
    not evaluate it again.
    """
    fields = list(to_arrow_type(schema))

    def compute_chunk(chunk: pa.Array) -> pa.Array:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(compute(chunk), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    @arrow_udf(schema)
    def compute_udf(values: pa.Array) -> pa.Array:
        results = [
            compute_chunk(values[chunk_slice])
            for chunk_slice in iter_chunk_slices(values, chunk_length)
        ]
        return pa.concat_arrays(results) if results else pa.array([], pa.struct(fields))

    replaced_cols = [df[name] for name in df.columns if name.lower() in schema.names]
    return df.select("*", inline(array(compute_udf(input_col)))).drop(*replaced_cols)


def iter_chunk_slices(
    values: pa.Array, max_length: int = MAX_CHUNK_LENGTH
) -> Iterator[slice]:
    """Yield slices of at most ``max_length`` bytes or elements and at most ``max_length // 1024`` rows.

    Every slice has at least one row, so an oversized value gets its own slice.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = np.concatenate(
        [[0], np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)]
    )
    start = 0
    while start < len(values):
        rows_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_length, side="right"))
            - 1
            - start
        )
        num_rows = max(min(rows_within_limit, max_length // 1024), 1)
        yield slice(start, start + num_rows)
        start += num_rows


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size along with its code. Each Python worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


@dataclass(frozen=True)
class _CloudpickleWrapper:
    model: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)
