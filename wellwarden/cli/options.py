"""Map CLI options to function arguments. Commands are plain functions whose parameters match options by name."""

import argparse
import csv
import inspect
import json
import os
import sys
from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from wellwarden.operators import reports, responses
from wellwarden.session import get_or_create_session
from wellwarden.sources import serving
from wellwarden.streaming.job import StreamJob
from wellwarden.streaming.sources import FolderSource, TopicSource

# The URL may contain a password, so it comes from the environment rather than from the command line.
JDBC_URL_ENV_VAR = "WELLWARDEN_JDBC_URL"


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _output_format(text: str) -> str:
    if text not in ("table", "json", "csv"):
        raise argparse.ArgumentTypeError("choose table, json or csv")
    return text


_OPTIONS: dict[str, tuple[Callable[[str], object], str]] = {
    "feed": (str, "telemetry as JSON Lines: a file, a folder or a pattern"),
    "orders": (str, "work orders as CSV with a header"),
    "failures": (str, "the failure log as JSON arrays"),
    "bronze": (str, "the bronze folder"),
    "silver": (str, "the silver folder"),
    "gold": (str, "the gold folder"),
    "kpis": (str, "gold, or any Parquet export of it"),
    "rules": (str, "a Parquet table of declared rules"),
    "suites": (str, "a YAML suite file, or a pattern for several"),
    "requests": (str, "a Parquet log of page requests"),
    "order_changes": (str, "the journal of work orders, as Parquet"),
    "failure_changes": (str, "the journal of failures, as Parquet"),
    "published_at": (instant, "gold already reflects the changes recorded before this"),
    "arrived_from": (
        date.fromisoformat,
        "read bronze only from this day of arrival on",
    ),
    "output_format": (_output_format, "how to print: table, json or csv"),
    "shards": (
        int,
        "how many shards a new table gets; by default four per shuffle partition",
    ),
    "partitions": (int, "how many partitions the topic has"),
    "data": (str, "a dataset folder"),
    "name": (str, "the name of a query"),
    "parameters": (
        json.loads,
        """the query's parameters as a JSON object, such as '{"now": "2026-01-31"}'""",
    ),
    "output": (str, "the folder to write"),
    "sample": (str, "where to put a CSV sample of gold"),
    "quarantine": (str, "where to set aside the rows that would fail the gate"),
    "untimely": (str, "where to set aside messages more than an hour off"),
    "table": (
        str,
        f"the serving table; in the database at ${JDBC_URL_ENV_VAR} if set, else in Spark's catalog",
    ),
    "table_path": (str, "where a catalog table keeps its files"),
    "now": (instant, "the present for time checks; by default the clock"),
    "asset": (str, "only this asset"),
    "start": (date.fromisoformat, "the first day"),
    "end": (date.fromisoformat, "the last day"),
    "limit": (int, "how many rows to show"),
    "file_mb": (int, "the target size of a file's rows"),
    "checkpoints": (str, "the folder for this job's checkpoints"),
    "inbox": (str, "a folder of Parquet message files"),
    "servers": (str, "Kafka bootstrap servers, instead of --inbox"),
    "topic": (str, "the Kafka topic"),
    "since": (instant, "skip messages received before this"),
    "batch_size": (int, "the most files, or Kafka messages, in one batch"),
    "every": (str, "keep running, with a batch this often, such as '30 seconds'"),
}


def _serving_table(
    spark: SparkSession,
    table: str = serving.DEFAULT_TABLE,
    table_path: str | None = None,
) -> serving.ServingTable:
    if url := os.environ.get(JDBC_URL_ENV_VAR):
        return serving.DatabaseTable(spark, url, table)
    return serving.CatalogTable(spark, table, table_path)


def _stream_job(
    spark: SparkSession, checkpoints: str, every: str | None = None
) -> StreamJob:
    return StreamJob(spark, checkpoints, every)


def _message_stream(
    spark: SparkSession,
    inbox: str | None = None,
    servers: str | None = None,
    topic: str | None = None,
    since: datetime | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    if inbox and not servers:
        return FolderSource(inbox, since, batch_size).read(spark)
    if servers and topic and not inbox:
        return TopicSource(servers, topic, since, batch_size).read(spark)
    raise ValueError("give either --inbox, or --servers and --topic")


# Factories for parameters that are built from several CLI options.
_PARAMETER_FACTORIES = {
    "served": _serving_table,
    "job": _stream_job,
    "messages": _message_stream,
}


def add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    """Add a CLI option for each function parameter. Parameters without a default are required."""
    for name, parameter in inspect.signature(func).parameters.items():
        if name in _PARAMETER_FACTORIES:
            add_options(parser, _PARAMETER_FACTORIES[name])
        elif name != "spark":
            arg_type, help_text = _OPTIONS[name]
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}", type=arg_type, help=help_text, **kwargs
            )


def call(func: Callable, options: argparse.Namespace) -> object:
    """Call the function with the parsed options, starting a Spark session only if one is needed."""

    def resolve_argument(name: str) -> object:
        if name == "spark":
            return get_or_create_session()
        return (
            call(_PARAMETER_FACTORIES[name], options)
            if name in _PARAMETER_FACTORIES
            else getattr(options, name)
        )

    return func(*map(resolve_argument, inspect.signature(func).parameters))


def show(df: DataFrame, limit: int = reports.MAX_PAGE_ROWS) -> None:
    """Print the first ``limit`` rows without truncating values."""
    df.show(limit, truncate=False)


def print_results(
    df: DataFrame, output_format: str, limit: int = reports.MAX_PAGE_ROWS
) -> None:
    """Print a bounded result. JSON is ``count`` and ``items`` if there is a ``position`` column, else a single row."""
    if output_format == "json":
        json_col = (
            responses.collect_items(df)
            if "position" in df.columns
            else responses.as_json(struct("*"))
        )
        print(df.select(json_col).first()[0])
    elif output_format == "csv":
        writer = csv.writer(sys.stdout, lineterminator="\n", quoting=csv.QUOTE_STRINGS)
        writer.writerows([df.columns, *df.collect()])
    else:
        show(df, limit)
