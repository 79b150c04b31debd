"""A ledger of processed keys for deduplicating a stream, however late a duplicate arrives.

This state can never expire, so it is stored as Parquet rather than in Spark's state store. It takes
a few bytes per key, keeps nothing on executors, and needs no recovery after executor loss. Older
keys are partitioned into hash blocks, and a batch reads only the blocks that its keys map to.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit, pmod

from tillstar.operators.groups import first_per_key
from tillstar.operators.merge import deduplicate_new_rows
from tillstar.storage import glob_paths, write_table
from tillstar.streaming.tables import BatchTable

MERGE_FACTOR = 16

# Keys that differ only in their trailing characters hash to the same block. New IDs are nearly
# sequential, so a batch of them reads few blocks, and a resent ID reads just one.
BLOCK_CHARACTERS = 5
MAX_BLOCKS = 4096

_BLOCK_COLUMN = "key_block"


@dataclass(frozen=True)
class KeyedAppendTable(BatchTable):
    """An append-only table in which each key is written by exactly one batch.

    Keys use tiered compaction: every 16 batches merge into a sorted run, every 16 runs into a larger
    run, and so on. A lookup reads at most 15 batches plus the matching blocks of a few dozen runs.
    """

    keys: Sequence[str]

    def start_with(self, keys: DataFrame) -> int:
        """Seed a new ledger with existing keys and return its next batch ID."""
        self._merge(keys.select(*self.keys), range(MERGE_FACTOR))
        return MERGE_FACTOR

    def first_unseen(
        self, rows: DataFrame, batch_id: int, order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Deduplicate ``rows`` to the first row per key, excluding keys from earlier batches."""
        spark = rows.sparkSession
        keys_df = rows.select(*self.keys)
        runs = runs_before(batch_id)
        reader = spark.read.schema(keys_df.schema).option("recursiveFileLookup", "true")
        if runs and len(runs[0]) > 1 and not self._is_merged(spark, runs[0]):
            source_runs = [
                run for run in runs_before(batch_id - 1) if run.start in runs[0]
            ]
            self._merge(
                reader.parquet(*self._paths(spark, [*source_runs, runs[0][-1:]], "*")),
                runs[0],
            )
        blocks = (
            keys_df.select(self._block()).distinct().collect()
            if batch_id >= MERGE_FACTOR
            else []
        )
        paths = self._paths(
            spark, runs, "{" + ",".join(str(row[0]) for row in blocks) + "}"
        )
        if not paths:
            return first_per_key(rows, self.keys, order_by)
        return deduplicate_new_rows(rows, reader.parquet(*paths), self.keys, order_by)

    def _merge(self, keys: DataFrame, run: range) -> None:
        """Write the keys of a run, sorted and partitioned by block."""
        partitioned_df = keys.withColumn(
            _BLOCK_COLUMN, self._block()
        ).repartitionByRange(_BLOCK_COLUMN, *self.keys)
        sorted_df = partitioned_df.sortWithinPartitions(_BLOCK_COLUMN, *self.keys)
        write_table(
            sorted_df, self.folder, _run_name(run), partition_by=[_BLOCK_COLUMN]
        )

    def _is_merged(self, spark: SparkSession, run: range) -> bool:
        return bool(glob_paths(spark, f"{self.folder}/{_run_name(run)}/_SUCCESS"))

    def _block(self) -> Column:
        key = col(self.keys[0]).cast("string")
        return pmod(
            F.hash(left(key, F.length(key) - BLOCK_CHARACTERS)), lit(MAX_BLOCKS)
        )

    def _paths(
        self, spark: SparkSession, runs: Sequence[range], blocks: str
    ) -> list[str]:
        """Return paths of single batches and merged-run partitions matching the ``blocks`` glob."""
        paths = [self.partition(run.start) for run in runs if len(run) == 1]
        for name in (_run_name(run) for run in runs if len(run) > 1):
            paths += glob_paths(spark, f"{self.folder}/{name}/{_BLOCK_COLUMN}={blocks}")
        return paths


def runs_before(batch_id: int) -> list[range]:
    """Return the runs covering all earlier batches, newest first, based only on ``batch_id``."""
    runs, end, length = [], batch_id, 1
    while end:
        if end % (length * MERGE_FACTOR):
            runs.append(range(end - length, end))
            end -= length
        else:
            length *= MERGE_FACTOR
    return runs


def _run_name(run: range) -> str:
    """Return a merged run's relative path. The leading underscore hides it from table readers."""
    return f"_merged/{run.start}-{run[-1]}"
