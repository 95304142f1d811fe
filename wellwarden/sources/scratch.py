"""Materialization of intermediate results in the shared checkpoint directory, where they survive executor loss."""

import tempfile
import uuid
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from wellwarden.session import is_local, with_settings
from wellwarden.sources import storage

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Setting the file open cost equal to the maximum partition size stops Spark from packing several files into one task.
_ONE_FILE_PER_TASK = dict.fromkeys(
    ["spark.sql.files.openCostInBytes", "spark.sql.files.maxPartitionBytes"], "128m"
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. If unset, use a temporary one in local mode and raise otherwise."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wellwarden-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty subdirectory of the checkpoint directory that is deleted when the application exits."""
    return storage.create_temp_dir(
        spark, f"{get_checkpoint_dir(spark).rstrip('/')}/wellwarden-{uuid.uuid4().hex}"
    )


def materialize_with_size(
    df: DataFrame, scratch_dir: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its size in bytes. Pass ``scratch_dir`` to reuse a ``scratch_folder``."""
    spark = df.sparkSession
    path = f"{scratch_dir or scratch_folder(spark)}/rows"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path), storage.size_in_bytes(
        spark, path
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating its lineage so its values are never recomputed."""
    return materialize_with_size(df)[0]


def materialize_in_chunks(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Materialize ``df`` and read it in a cloned session where each scan task gets at most ``rows_per_task`` rows."""
    path = f"{scratch_folder(df.sparkSession)}/rows"
    df.write.option("maxRecordsPerFile", rows_per_task).parquet(path)
    return (
        with_settings(df, _ONE_FILE_PER_TASK)
        .sparkSession.read.schema(df.schema)
        .parquet(path)
    )


class DoubleBuffer:
    """Scratch space for iterative jobs that alternates between two paths to bound disk usage."""

    def __init__(self, spark: SparkSession) -> None:
        scratch_dir = scratch_folder(spark)
        self._paths = cycle([f"{scratch_dir}/even", f"{scratch_dir}/odd"])

    def write(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``. The result stays readable during the next write and is overwritten by the one after."""
        path = next(self._paths)
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
