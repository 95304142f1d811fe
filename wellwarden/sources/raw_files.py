"""Readers and writers for the three raw inputs in their source formats: JSON Lines, CSV and JSON arrays.

Each reader accepts a file, directory or glob pattern. Each writer creates a new directory that its reader can load.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    to_json,
    when,
)

from wellwarden import schemas
from wellwarden.operators import cleaning
from wellwarden.sources import storage

# Quotes are escaped by doubling and backslashes are literal, as in RFC 4180.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV and JSON files are not splittable, so each is read by a single task and must stay small.
_ORDERS_PER_FILE = 500_000
_FAILURES_PER_FILE = 20_000

# Field names repeat on every line, so even the fastest gzip level compresses them away. Gzip is not splittable, and
# Spark packs files into tasks by compressed size plus an open cost, so small files also bound the rows per task.
_FEED_COMPRESSION = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_READINGS_PER_FILE = 50_000


def read_telemetry(spark: SparkSession, path: str) -> DataFrame:
    """Read raw readings from a JSON Lines feed and add ``arrival``, a sort key for arrival order.

    The key is the ``line_no`` field where present, and otherwise the file path and position within the file.
    """
    raw_df = spark.read.schema(schemas.FILE_FEED).json(
        storage.require_exists(spark, path, "telemetry feed")
    )
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("line"),
    )
    is_line_no_null = col("line_no").isNull()
    return raw_df.withColumn(
        "arrival", struct("line_no", when(is_line_no_null, position).alias("place"))
    )


def write_telemetry(readings: DataFrame, path: str) -> None:
    """Export raw readings as gzipped JSON Lines files."""
    readings.write.options(
        maxRecordsPerFile=_READINGS_PER_FILE, **_FEED_COMPRESSION
    ).json(path)


def read_untyped_work_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read raw work orders from CSV. A header that does not match the schema fails rather than misaligning columns.

    In files with CRLF line endings, Spark normalizes a CRLF inside a value to LF.
    """
    reader = spark.read.schema(schemas.WORK_ORDERS).options(
        multiLine=True, enforceSchema=False, **_CSV_DIALECT
    )
    return reader.csv(storage.require_exists(spark, path, "work orders"))


def read_work_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read work orders from CSV and parse them into typed columns."""
    return cleaning.type_work_orders(read_untyped_work_orders(spark, path))


def write_work_orders(orders: DataFrame, path: str) -> None:
    """Export raw work orders as CSV files with a header."""
    writer = orders.select(schemas.WORK_ORDERS.names).write
    writer.options(
        quoteAll=True, maxRecordsPerFile=_ORDERS_PER_FILE, **_CSV_DIALECT
    ).csv(path)


def read_untyped_failures(spark: SparkSession, path: str) -> DataFrame:
    """Read raw failures from files that each contain one JSON array.

    A path or pattern ending in ``.jsonl`` is read as JSON Lines instead, which is splittable across tasks.
    """
    reader = spark.read.schema(schemas.FAILURES).option(
        "multiLine", not path.endswith(".jsonl")
    )
    return reader.json(storage.require_exists(spark, path, "failure log"))


def read_failures(spark: SparkSession, path: str) -> DataFrame:
    """Read the failure log and parse it into typed columns."""
    return cleaning.type_failures(read_untyped_failures(spark, path))


def stream_failures(spark: SparkSession, path: str) -> DataFrame:
    """Stream typed failures from JSON array files as they arrive in a directory."""
    reader = spark.readStream.schema(schemas.FAILURES).option("multiLine", True)
    return cleaning.type_failures(
        reader.json(storage.require_exists(spark, path, "failure log"))
    )


def write_failures(
    failures: DataFrame, path: str, rows_per_file: int = _FAILURES_PER_FILE
) -> None:
    """Export raw failures as files that each contain one pretty-printed JSON array."""
    record_json = to_json(
        struct(*schemas.FAILURES.names), {"pretty": "true", "ignoreNullFields": "false"}
    )
    # Sort first so that a retried task assigns the same row IDs and therefore produces the same files.
    json_df = failures.select(record_json.alias("element")).sortWithinPartitions(
        "element"
    )
    chunked_df = json_df.withColumn(
        "file", expr(f"monotonically_increasing_id() div {rows_per_file:d}")
    )
    array_body = replace(
        concat_ws(",\n", collect_list("element")), lit("\n"), lit("\n  ")
    )
    arrays_df = chunked_df.groupBy("file").agg(
        concat(lit("[\n  "), array_body, lit("\n]")).alias("value")
    )
    arrays_df.select("value").write.option("maxRecordsPerFile", 1).text(path)
