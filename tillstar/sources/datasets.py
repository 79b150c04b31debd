"""Unified reader for ad hoc CSV and workbook datasets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources import inferred_csv, workbooks
from tillstar.sources.lines import read_lines
from tillstar.storage import resolve_output_folder, write_table

log = logging.getLogger(__name__)


def read_dataset(
    spark: SparkSession,
    path: str,
    sheet: str | int = 0,
    multiline: bool = False,
    report_to: str | None = None,
) -> DataFrame:
    """Read a dataset, taking column names from its header and inferring their types.

    A path or glob ending in ``.csv`` is read as CSV; set ``multiline`` if quoted fields may
    contain line breaks. Any other path is read as a workbook, or a folder or glob of workbooks,
    with ``sheet`` selecting a sheet by name or index. Rejected records and workbooks are written
    to the ``left_out`` table in the ``report_to`` folder, and their count is logged as a warning.
    """
    if path.endswith(".csv"):
        lines = read_lines(spark, path, multiline)
        df = inferred_csv.parse_typed_table(lines)
        rejects = inferred_csv.find_rejected_lines(lines)
    else:
        df, rejects = workbooks.read_with_inferred_schema(spark, path, sheet)
    rejects = write_table(rejects, resolve_output_folder(spark, report_to), "left_out")
    if count := rejects.count():
        log.warning("Left out %d records or files, such as %s", count, rejects.first())
    return df
