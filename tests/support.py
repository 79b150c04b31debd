"""Helpers for building small test inputs and comparing Spark results with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.schema import LINE_COLUMNS, STAGING_MAX_LENGTHS, TABLE_SCHEMAS
from tillstar.session import setting

HEADERS = [
    name.replace("sub_", "sub-").replace("_", " ").title() for name in LINE_COLUMNS
]

# All customers, locations and products in the tests are fictional.
_DEFAULT_LINE = {
    "order_id": "O-1",
    "order_date": date(2024, 1, 15),
    "ship_date": date(2024, 1, 18),
    "ship_mode": "Post",
    "customer_id": "C-1",
    "customer_name": "Ada Example",
    "segment": "Trade",
    "country": "Testland",
    "city": "Alpha",
    "state": "North",
    "postal_code": "01234",
    "region": "Hills",
    "product_id": "P-1",
    "category": "Garden",
    "sub_category": "Bulbs",
    "product_name": "Tulip",
    "sales": Decimal("10"),
    "quantity": 1,
    "discount": Decimal("0"),
    "profit": Decimal("2"),
}


def line(row_id: int | None, **changes) -> dict:
    """Build an order line from valid defaults and overrides. Amounts may be strings or integers."""
    row = {"row_id": row_id, **_DEFAULT_LINE, **changes}
    for name in ("sales", "discount", "profit"):
        if isinstance(row[name], str | int):
            row[name] = Decimal(row[name])
    return row


def has_null(row: Mapping) -> bool:
    return None in row.values()


def is_too_long(row: Mapping) -> bool:
    return any(
        len(row[name] or "") > limit for name, limit in STAGING_MAX_LENGTHS.items()
    )


def feed_rows(*batches: Iterable[dict]) -> list[dict]:
    """Convert order lines to feed rows, numbering batches from 1 and arrivals across batches."""
    numbered = [
        (load_no, row) for load_no, rows in enumerate(batches, 1) for row in rows
    ]
    return [
        {
            "arrival_no": arrival_no,
            "load_no": load_no,
            "received_at": datetime(2025, 1, 1),
        }
        | row
        for arrival_no, (load_no, row) in enumerate(numbered, 1)
    ]


def csv_record(row: Mapping, **raw_fields: str) -> str:
    """Format an order line as CSV. ``raw_fields`` are inserted without quoting or validation."""

    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if '"' in text or "," in text else text
        )

    return ",".join(
        raw_fields.get(name, format_field(row[name])) for name in LINE_COLUMNS
    )


def write_extract(path: Path, *records: Mapping | str) -> None:
    """Write order lines or raw strings to a CSV extract with the standard header."""
    csv_lines = [
        record if isinstance(record, str) else csv_record(record) for record in records
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([",".join(HEADERS), *csv_lines]) + "\n", encoding="utf-8")


def arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table]))


def frame(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the table's declared schema. Omitted columns default to null."""
    return spark.createDataFrame(arrow_table(table, rows), TABLE_SCHEMAS[table])


def write_data_folder(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(table, tables.get(table, ())), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


@contextmanager
def plans_for_large_tables(spark: SparkSession) -> Iterator[None]:
    """Disable auto broadcast joins and partition coalescing to mimic large tables on a cluster."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


def run_duckdb_query(
    data_dir: str, statement: str, columns: Sequence[str] | None = None
) -> list[tuple]:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(statement)
        assert columns is None or result.columns == list(columns)
        return result.fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, allowing for float rounding."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = all(
            _same_value(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    assert_same_rows(df.collect(), run_duckdb_query(data_dir, statement, df.columns))


def assert_rank_within_tolerance(
    column: pd.Series, estimates: Mapping[float, float]
) -> None:
    """Assert that each quantile estimate's rank error is at most 0.1% of the count, plus one."""
    for p, estimate in estimates.items():
        assert (column < estimate).sum() <= (p + 0.001) * len(column) + 1
        assert (column <= estimate).sum() >= (p - 0.001) * len(column) - 1


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as scalars or several columns as tuples, preserving row order."""
    rows = df.select(*columns).collect()
    return [row[0] for row in rows] if len(columns) == 1 else list(map(tuple, rows))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return physical_plan(df)


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list, populated on exit with the input row count of each stage run in the block."""
    sc = spark.sparkContext
    scala_sc, counts = sc._jsc.sc(), []

    def get_last_job_id() -> int:
        scala_sc.listenerBus().waitUntilEmpty()
        jobs = scala_sc.statusStore().jobsList(None)
        return -1 if jobs.isEmpty() else jobs.head().jobId()

    first_job_id = get_last_job_id() + 1
    yield counts
    jobs = map(
        sc.statusTracker().getJobInfo, range(first_job_id, get_last_job_id() + 1)
    )
    stages = {stage for job in jobs for stage in job.stageIds}
    counts += [
        scala_sc.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in stages
    ]


def _same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row: tuple) -> list:
    return [(v is None, float(f"{v:.7g}") if isinstance(v, float) else v) for v in row]
