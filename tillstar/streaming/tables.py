"""Parquet sink tables with exactly-once micro-batch writes."""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstar.storage import hadoop_path, glob_paths, write_table

VERSIONS_KEPT = 10

_BATCH = "batch_id"


@dataclass(frozen=True)
class BatchTable:
    """A table with one partition per micro-batch.

    Each batch overwrites its own partition and reads only earlier ones, so replaying it after a
    restart is idempotent.
    """

    folder: str

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write ``rows`` to the batch's partition and read them back."""
        return write_table(rows, self.folder, f"{_BATCH}={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the rows of all completed batches."""
        df = spark.read.parquet(self.folder)
        return df.filter(col(_BATCH) <= self._last_finished(spark)).drop(_BATCH)

    def partition(self, batch_id: int | str) -> str:
        """Return the partition path for a batch."""
        return f"{self.folder}/{_BATCH}={batch_id}"

    def _last_finished(self, spark: SparkSession) -> int:
        """Return the ID of the last completed batch.

        Batches complete in order, so a binary search avoids listing every partition.
        """

        def is_pending(batch_id: int) -> bool:
            return not glob_paths(spark, f"{self.partition(batch_id)}/_SUCCESS")

        if is_pending(0):
            raise FileNotFoundError(f"No batch has been written to {self.folder} yet.")
        upper_bound = next(2**power for power in count() if is_pending(2**power))
        return bisect_left(range(upper_bound), True, key=is_pending) - 1


@dataclass(frozen=True)
class ResultVersions(BatchTable):
    """A versioned table in which each batch writes a full snapshot.

    A job retains its most recent versions for in-flight readers and deletes its older ones.
    Versions left by earlier job runs are never deleted.
    """

    _written: deque[int] = field(default_factory=deque, compare=False)

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        written_df = super().write(rows, batch_id)
        if batch_id not in self._written:
            self._written.append(batch_id)
        if len(self._written) > VERSIONS_KEPT:
            expired_partition = self.partition(self._written.popleft())
            file_system, path = hadoop_path(rows.sparkSession, expired_partition)
            file_system.delete(path, True)
        return written_df

    def latest(self, spark: SparkSession) -> DataFrame:
        """Return the rows of the last completed batch."""
        return spark.read.parquet(self.partition(self._last_finished(spark)))

    def with_previous(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Union ``rows`` with the same columns from the previous batch, if there is one."""
        if batch_id == 0:
            return rows
        previous_path = self.partition(batch_id - 1)
        return rows.unionByName(
            rows.sparkSession.read.schema(rows.schema).parquet(previous_path)
        )

    def _last_finished(self, spark: SparkSession) -> int:
        markers = glob_paths(spark, f"{self.partition('*')}/_SUCCESS")
        if not markers:
            raise FileNotFoundError(f"No batch has been written to {self.folder} yet.")
        return max(
            int(path.removesuffix("/_SUCCESS").rpartition("=")[2]) for path in markers
        )


def get_result_versions(output: str) -> ResultVersions:
    """Return a job's versioned result table."""
    return ResultVersions(f"{output}/result")


def read_current_result(spark: SparkSession, output: str) -> DataFrame:
    """Read a job's result as of its last completed batch. Safe to call while the job is running."""
    return get_result_versions(output).latest(spark)
