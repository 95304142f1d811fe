"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

import time
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _resolve_raw_path(spark: SparkSession, path: str):
    """Resolve a path, bypassing Hadoop's local checksum files, which would make manually edited files unreadable."""
    fs, hadoop_path = _resolve_path(spark, path)
    return (
        fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs
    ), hadoop_path


def absolute(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path exists or a glob pattern has any matches."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or []) > 0


def require_exists(spark: SparkSession, path: str, what: str) -> str:
    """Return ``path`` if it exists; otherwise raise ``FileNotFoundError``, describing the input as ``what``."""
    if not exists(spark, path):
        raise FileNotFoundError(f"no {what} at {path}")
    return path


def require_safe_to_overwrite(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it is unused or contains Spark output; otherwise raise ``ValueError``.

    This prevents a mistyped output path from overwriting unrelated data.
    """
    fs, hadoop_path = _resolve_path(spark, path)
    in_use = fs.isFile(hadoop_path) or exists(spark, f"{path}/[^_.]*")
    if in_use and not exists(
        spark, f"{path}/{{_SUCCESS,_temporary,_latest_change,part-*}}"
    ):
        raise ValueError(
            f"{path} holds something other than a table, and will not be overwritten"
        )
    return path


def require_disjoint_paths(spark: SparkSession, *paths: str | None) -> None:
    """Raise ``ValueError`` if any path equals or is nested under another. Empty and ``None`` paths are ignored."""
    qualified_paths = sorted(
        absolute(spark, path).rstrip("/") + "/" for path in paths if path
    )
    for previous, current in pairwise(qualified_paths):
        if current.startswith(previous):
            raise ValueError(f"{current} must be apart from {previous}")


def is_local_path(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on the local file system."""
    return _resolve_path(spark, path)[0].getUri().getScheme() == "file"


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under a path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_size_in_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of the files under all matches of a glob pattern, or 0 if nothing matches."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sum(
        (
            status.getLen()
            if status.isFile()
            else fs.getContentSummary(status.getPath()).getLength()
        )
        for status in fs.globStatus(hadoop_path) or []
    )


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _resolve_raw_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing one."""
    fs, hadoop_path = _resolve_raw_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_or_create_text_file(
    spark: SparkSession, path: str, first_value: Callable[[], object]
) -> str:
    """Return a text file's contents, initializing it with ``first_value()`` if it is missing or empty."""
    if not (text := read_text_file(spark, path)):
        write_note(spark, path, text := str(first_value()))
    return text


def wait_for_clock_tick(spark: SparkSession, folder: str) -> int:
    """Return the file system's current time in milliseconds.

    Blocks until new files in ``folder`` get a later modification time than the one returned.
    """
    path = f"{folder}/_clock"
    fs, hadoop_path = _resolve_path(spark, path)

    def probe_fs_time() -> int:
        write_note(spark, path, "tick")
        return fs.getFileStatus(hadoop_path).getModificationTime()

    start_ms = probe_fs_time()
    while probe_fs_time() == start_ms:
        time.sleep(0.02)
    return start_ms


def create_temp_dir(spark: SparkSession, path: str) -> str:
    """Create a directory that is deleted on application exit. The path must be new, so no existing data is lost."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
