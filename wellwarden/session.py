"""SparkSession creation and general session utilities."""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# None of these settings affect results: timestamps are handled as UTC regardless of the session time zone.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def get_or_create_session(
    app_name: str = "wellwarden", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one.

    A new session takes its master and resource configuration from ``spark-submit`` or ``settings``.
    """
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    if is_local(spark) and spark.conf.get(_LISTING_SETTING, None) is None:
        # In local mode, listing a few years of daily partitions on the driver is faster than launching a listing job.
        spark.conf.set(_LISTING_SETTING, "1024")
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which is also the most a skewed key is worth spreading across."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_setting_in_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting in bytes, converting from its unit suffix if it has one."""
    amount, unit = re.match(
        r"(-?\d+)([kmgtp]?)", spark.conf.get(key).strip().lower()
    ).groups()
    return int(amount) * 1024 ** ["", *"kmgtp"].index(unit)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_stream_partitions(spark: SparkSession) -> int:
    """Return the number of state store partitions for a new stream.

    Each state store commits on every micro-batch, so local mode caps the number at the core count.
    """
    num_partitions = get_shuffle_partitions(spark)
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else num_partitions
    )


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the same SQL settings as ``spark``, plus the given overrides."""
    session = spark.newSession()
    inherited_settings = session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_settings.get(key) != value:
            session.conf.set(key, value)
    return session


def with_settings(df: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Bind a batch or streaming DataFrame to a cloned session, so the SQL overrides affect no other query."""
    spark = df.sparkSession
    session = clone_session(spark, overrides)
    view_name = f"wellwarden_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so small jobs can use the cores a large job leaves idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, which can be read without a Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
