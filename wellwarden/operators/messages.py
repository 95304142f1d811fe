"""Serialization of telemetry readings to and from the topic's JSON payloads."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    is_valid_utf8,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wellwarden import schemas
from wellwarden.functions import numbers
from wellwarden.functions.columns import named_struct

STRICT_JSON = {"allowSingleQuotes": "false"}


def is_single_json_object(text: Column, is_parsed: Column) -> Column:
    """Check that the text is valid UTF-8 and contains exactly one JSON object with no trailing content.

    ``is_parsed`` means Spark already parsed a leading object, but Spark ignores trailing content. That suffices for
    a typical message, whose only closing brace is its last character. Other text is parsed inside an array, followed
    by a hash sentinel that the text cannot forge: the sentinel is the second element only if the text is one value.
    """
    sentinel = xxhash64(text)
    wrapped = concat(
        lit("["), text, lit(',{"seal":'), sentinel.cast("string"), lit("}]")
    )
    items = from_json(wrapped, "array<struct<seal: bigint>>", STRICT_JSON)
    sentinel_matches = text.rlike(r"^\s*\{") & get(items, 1)["seal"].eqNullSafe(
        sentinel
    )
    all_but_last_byte = substr(
        text.cast("binary"), lit(1), octet_length(text) - 1
    ).cast("string")
    is_flat = text.endswith("}") & ~all_but_last_byte.contains("}")
    return (
        text.isNotNull()
        & is_valid_utf8(text)
        & ((is_parsed & is_flat) | sentinel_matches)
    )


def decode_with_validity(
    messages: DataFrame, fields: Sequence[str] = tuple(schemas.TELEMETRY.names)
) -> DataFrame:
    """Add the ``fields`` parsed from the payload and a ``readable`` flag for whether it is a valid JSON object."""
    text = col("payload").cast("string")
    parsed = col("_found")
    schema = StructType([schemas.TELEMETRY[name] for name in fields])
    df = messages.withColumn("_found", from_json(text, schema, STRICT_JSON))
    df = df.withColumn(
        "_readable", is_single_json_object(text, parsed[fields[0]].isNotNull())
    )
    is_valid = dict.fromkeys(fields, col("_readable"))

    if sensor_cols := [name for name in fields if name in schemas.SENSORS]:
        # Spark parses the strings "NaN" and "Infinity" as numbers, so reparse these rare rows to check the JSON types.
        needs_type_check = ~reduce(
            operator.and_, [numbers.is_finite(parsed[name]) for name in sensor_cols]
        )
        variants = from_json(
            text, ", ".join(f"{name} variant" for name in sensor_cols), STRICT_JSON
        )
        df = df.withColumn("_typed", when(needs_type_check, variants))
        for name in sensor_cols:
            is_valid[name] &= ~schema_of_variant(col("_typed")[name]).eqNullSafe(
                "STRING"
            )

    values = [when(is_valid[name], parsed[name]).alias(name) for name in fields]
    # The generator blocks predicate pushdown, so downstream filters cannot make Spark parse the payload again.
    return df.select(
        *messages.columns,
        inline(array(struct(*values, col("_readable").alias("readable")))),
    )


def decode(
    messages: DataFrame, fields: Sequence[str] = tuple(schemas.TELEMETRY.names)
) -> DataFrame:
    """Replace ``payload`` with its raw reading fields. Other columns pass through.

    A missing or mistyped field becomes null without affecting the others. A malformed payload yields all nulls.
    """
    return decode_with_validity(messages, fields).drop("payload", "readable")


def with_arrival_order(messages: DataFrame) -> DataFrame:
    """Add ``arrival``, a sort key that puts messages in arrival order.

    A partitioned topic has no global ordering, so its messages sort by ``broker_ts``, then partition, then offset.
    Messages without a ``topic_partition`` sort by ``message_seq`` alone.
    """
    partition = (
        col("topic_partition")
        if "topic_partition" in messages.columns
        else lit(None).cast("int")
    )
    received_ts = when(partition.isNotNull(), col("broker_ts"))
    return messages.withColumn(
        "arrival",
        named_struct(received=received_ts, partition=partition, seq=col("message_seq")),
    )


def encode(readings: DataFrame) -> DataFrame:
    """Replace the nine raw reading fields with a JSON ``payload`` ready to publish to the topic."""
    fields = [
        numbers.nan_to_null(name).alias(name) if name in schemas.SENSORS else name
        for name in schemas.TELEMETRY.names
    ]
    text = to_json(struct(*fields), {"ignoreNullFields": "false"})
    # JSON has no infinity literal, but a number that overflows a double is parsed back as infinity.
    has_infinity = reduce(
        operator.or_, [F.abs(name) == float("inf") for name in schemas.SENSORS]
    )
    overflow_text = regexp_replace(
        text, f'("(?:{"|".join(schemas.SENSORS)})":)"(-?)Infinity"', r"$1$2\1e999"
    )
    return readings.withColumn(
        "payload", when(has_infinity, overflow_text).otherwise(text).cast("binary")
    ).drop(*schemas.TELEMETRY.names)
