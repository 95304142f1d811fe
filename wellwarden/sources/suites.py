"""Readers and writers for expectation suites stored as user-editable YAML files.

Each file contains a ``suite_name`` and ``expectations``, a list of entries with a ``type`` and ``kwargs``. The prefix
of the suite name identifies the table to validate; for example, ``silver_expectations`` validates silver.
"""

import json
from importlib import resources

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from wellwarden.operators.quality import Suite
from wellwarden.sources import storage


def read_suites(spark: SparkSession, pattern: str) -> list[Suite]:
    """Read suites from a file or glob pattern. A missing or malformed file raises an error that includes its path."""
    suites = [
        _read_suite(spark, path)
        for path in storage.glob(
            spark, storage.require_exists(spark, pattern, "suite file")
        )
    ]
    if len({suite.name for suite in suites}) < len(suites):
        raise ValueError(f"two files of {pattern} have the same suite_name")
    return suites


def write_standard_suites(spark: SparkSession, output_dir: str) -> str:
    """Copy the bundled suites to ``output_dir``, skipping those already there, and return a glob pattern for them."""
    for file in resources.files("wellwarden").joinpath("suites").iterdir():
        storage.read_or_create_text_file(
            spark, f"{output_dir}/{file.name}", file.read_text
        )
    return f"{output_dir}/*.yml"


def _read_suite(spark: SparkSession, path: str) -> Suite:
    # Use Spark's bundled YAML parser, which only deserializes plain data types.
    try:
        parsed = spark._jvm.org.yaml.snakeyaml.Yaml().load(
            storage.read_text_file(spark, path)
        )
        content = json.loads(
            spark._jvm.com.fasterxml.jackson.databind.ObjectMapper().writeValueAsString(
                parsed
            )
        )
    except (Py4JJavaError, PySparkException, UnicodeDecodeError) as error:
        reason = (
            error.java_exception.getMessage()
            if isinstance(error, Py4JJavaError)
            else error
        )
        raise ValueError(f"the suite file {path} is malformed: {reason}") from None
    match content:
        case {"suite_name": str(name), "expectations": list(expectations)}:
            return Suite(name, expectations)
    raise ValueError(
        f"the suite file {path} is malformed: it needs a suite_name and a list of expectations"
    )
