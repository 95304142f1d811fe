"""Sessions tuned to their input size, so larger inputs produce more tasks rather than larger tasks.

Spark splits files using the settings of the session that reads them, so read the input through the returned session.
"""

import math

from pyspark.sql import SparkSession

from wellwarden.session import (
    clone_session,
    get_setting_in_bytes,
    get_shuffle_partitions,
)
from wellwarden.sources import storage

# Readings can expand to 20x their compressed size in a sort or in a hash table of their keys.
_BYTES_PER_TASK = 16 * 2**20

_TASK_SIZE_SETTINGS = [
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
]


def create_sized_session(spark: SparkSession, path: str) -> SparkSession:
    """Clone the session with enough shuffle partitions for a file, directory or glob, never reducing the count."""
    min_partitions = math.ceil(
        storage.glob_size_in_bytes(spark, path) / _BYTES_PER_TASK
    )
    return clone_session(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                max(min_partitions, get_shuffle_partitions(spark))
            )
        },
    )


def create_small_task_session(spark: SparkSession, path: str) -> SparkSession:
    """Like ``create_sized_session``, but also cap scan and AQE partition sizes so each task's keys fit in memory."""
    session = create_sized_session(spark, path)
    for key in _TASK_SIZE_SETTINGS:
        session.conf.set(key, min(get_setting_in_bytes(session, key), _BYTES_PER_TASK))
    return session
