"""Read text files with line numbers while keeping large files splittable across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    sort_array,
    struct,
    url_decode,
    when,
    xxhash64,
)

from tillstar.functions.columns import prevent_inlining
from tillstar.operators.joins import broadcast_if_small, lookup_join
from tillstar.operators.ordering import with_running_totals
from tillstar.sources import file_tasks
from tillstar.sources.listing import list_files
from tillstar.storage import materialize

# Caps the size of a multiline record: a quote still open past this limit is treated as unclosed.
MAX_RECORD_BYTES = 64 * 1024 * 1024

_SPLIT_KEYS = ["file_path", "_split_start"]


def source_file_name() -> Column:
    """Return the decoded name of a row's source file, which Spark reports URI-encoded."""
    encoded = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return url_decode(encoded).alias("file_name")


def scan_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Scan files into ``file_path``, ``file_name`` and ``line_text`` for :func:`number_lines`.

    Hidden and nested files are included, and an empty file yields one empty line. ``line_end``
    sets the line separator; by default, any line ending is recognized.
    """
    files = list_files(spark, path)
    lines = spark.read.text(path, lineSep=line_end, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_path"),
        source_file_name(),
        col("value").alias("line_text"),
        col("_metadata.file_block_start").alias("_split_start"),
    )
    skipped_files = files.filter(col("is_hidden") | (col("size") == 0))
    if skipped_files.isEmpty():
        return lines
    reader = partial(file_tasks.read_lines, line_end=line_end)
    parallelism = spark.sparkContext.defaultParallelism
    repartitioned = skipped_files.select("file_path", "file_name").repartition(
        parallelism
    )
    extra_lines = repartitioned.mapInArrow(
        reader, lines.drop("_split_start").schema.toNullable()
    )
    return lines.unionByName(extra_lines.withColumn("_split_start", lit(0)))


def number_lines(lines: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add a one-based, per-file ``line_no`` to the output of :func:`scan_lines`.

    Callers may add columns or drop whole files beforehand, but must not filter or shuffle lines.
    The input is materialized in scan order, so upstream parsing runs only once. A line's number
    is its position within its file split plus the line count of the preceding splits, which
    avoids sorting or shuffling the lines.
    """
    position_cols = {
        "_split": xxhash64(*_SPLIT_KEYS),
        "_place": monotonically_increasing_id(),
    }
    materialized = materialize(lines.withColumns(position_cols), partition_by)
    running_count = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("_split_start")
    )
    offsets = materialize(
        materialized.groupBy("_split", *_SPLIT_KEYS)
        .agg(count("*").alias("lines"), F.max("_place").alias("last_place"))
        .select("_split", (running_count - col("last_place")).alias("_shift"))
    )
    return (
        materialized.join(broadcast_if_small(offsets), "_split")
        .withColumn("line_no", col("_place") + col("_shift"))
        .drop("_split", "_split_start", "_place", "_shift")
    )


def read_lines(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a file, folder or glob into ``file_path, file_name, line_no, line_text``.

    With ``multiline``, line breaks inside double quotes are preserved and do not end the row.
    """
    if multiline:
        return _merge_multiline_records(
            number_lines(scan_lines(spark, path, line_end="\n"))
        )
    return number_lines(scan_lines(spark, path))


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each multiline record into a single row, keeping its first line number.

    A multiline record starts on a line with an odd number of quotes and ends on the next such
    line, so a running count of those lines identifies records while files stay split across
    tasks. Lines from an unclosed quote onward are not merged, and the line containing that quote
    is later rejected as malformed.
    """
    text = col("line_text")
    odd = col("odd")
    running_odd = col("running_odd")
    with_parity = lines.withColumn("odd", regexp_count(text, lit('"')) % 2)
    with_parity = with_running_totals(
        with_parity, col("line_no"), ["odd"], groups=["file_path"]
    )
    record_id = ceil(running_odd / 2)
    is_multiline = ((odd == 1) | (running_odd % 2 == 1)) & (
        2 * record_id <= col("overall_odd")
    )
    tagged = materialize(
        with_parity.select(
            *lines.columns, when(is_multiline, record_id).alias("record")
        )
    )
    record_keys = ["file_path", "file_name", "record"]
    sizes = (
        tagged.dropna()
        .groupBy(*record_keys)
        .agg(F.sum(octet_length(text) + 1).alias("size"))
    )
    if not (oversized := sizes.filter(col("size") > MAX_RECORD_BYTES)).isEmpty():
        tagged = lookup_join(
            tagged, oversized, record_keys, spread_by=["line_no"], how="left"
        )
        tagged = tagged.withColumn("record", when(isnull("size"), col("record")))
    sorted_lines = sort_array(collect_list(struct("line_no", text)))["line_text"]
    merged_records = (
        tagged.dropna(subset="record")
        .groupBy(*record_keys)
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(sorted_lines, "\n").alias("line_text"),
        )
    )
    single_line_records = tagged.filter(isnull("record")).select(*lines.columns)
    records = single_line_records.unionByName(merged_records.select(*lines.columns))
    return records.withColumn(
        "line_text", prevent_inlining(regexp_replace(text, r"\r\z", ""))
    )
