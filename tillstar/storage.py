"""Store job outputs and intermediate tables on storage that survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.columns import named
from tillstar.session import map_concurrently

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Overwrite all partitions and write a _SUCCESS marker, regardless of the session defaults.
_FULL_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

_PUBLISHED_MARKER = "_published"

_working_folders: list[str] = []


def new_working_folder(spark: SparkSession, label: str) -> str:
    """Return a unique working folder path under the session's shared checkpoint folder."""
    folder = f"{_shared_folder(spark).rstrip('/')}/tillstar-{label}-{uuid.uuid4().hex}"
    _working_folders.append(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a temporary working folder."""
    return output or new_working_folder(spark, "output")


def remove_working_folders(spark: SparkSession) -> None:
    """Delete this process's working folders, invalidating any DataFrames that read from them."""
    while _working_folders:
        file_system, path = hadoop_path(spark, _working_folders.pop())
        file_system.delete(path, True)


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` under ``folder`` and read it back.

    Overwrites any existing or partially written table with that name. The rest of ``folder`` is
    left untouched.
    """
    path = f"{folder}/{name}"
    writer = df.write.mode("overwrite").options(
        **_FULL_OVERWRITE_OPTIONS, **(options or {})
    )
    writer.partitionBy(*partition_by).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*map(named, df.columns)) if partition_by else written_df


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write multiple tables concurrently with :func:`write_table`."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = map_concurrently(
        spark, lambda name: write_table(tables[name], folder, name), tables
    )
    return dict(zip(tables, written_dfs, strict=True))


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to an intermediate table and read it back, truncating its lineage.

    Unlike a cache, the table survives executor loss. It also enables column pruning and gives
    Spark accurate size statistics for choosing a join strategy.
    """
    return write_table(
        df, new_working_folder(df.sparkSession, "step"), "rows", partition_by
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if it does not exist and return its fully qualified path."""
    file_system, path = hadoop_path(spark, folder)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern on any file system that Spark can read."""
    file_system, path = hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def next_version_path(spark: SparkSession, prefix: str) -> str:
    """Return the next ``<prefix><n>`` path after all published or partially written versions."""
    return f"{prefix}{max(_list_version_numbers(spark, prefix), default=0) + 1}"


def publish_version(spark: SparkSession, version: str) -> None:
    """Atomically mark a folder from :func:`next_version_path` as complete."""
    make_folder(spark, f"{version}/{_PUBLISHED_MARKER}")


def latest_version_path(spark: SparkSession, prefix: str) -> str | None:
    """Return the highest-numbered published ``<prefix><n>`` path, or ``None`` if there is none."""
    versions = _list_version_numbers(spark, prefix, f"/{_PUBLISHED_MARKER}")
    return f"{prefix}{max(versions)}" if versions else None


def hadoop_path(spark: SparkSession, location: str):
    """Return a location's Hadoop ``FileSystem`` and ``Path``; PySpark has no wrapper for them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _list_version_numbers(
    spark: SparkSession, prefix: str, suffix: str = ""
) -> list[int]:
    paths = glob_paths(spark, f"{prefix}[0-9]*{suffix}")
    return [
        int(match[1])
        for path in paths
        if (match := re.search(rf"(\d+){suffix}$", path))
    ]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share."
        )
    return _local_temp_folder().name


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillstar-", ignore_cleanup_errors=True)
