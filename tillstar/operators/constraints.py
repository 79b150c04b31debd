"""Data quality checks for table constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    isnull,
    length,
    lit,
    when,
    zeroifnull,
)

from tillstar.functions.columns import all_of, any_of, explode_records, named


@dataclass(frozen=True)
class TableConstraints:
    """The constraints that a table's rows must satisfy.

    ``unique`` maps a column to its functionally dependent attributes: rows with the same value
    in that column must have the same attribute values.
    """

    not_null: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    primary_key: Sequence[str] = ()
    unique: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def null_tests(self) -> dict[str, Column]:
        """Map each required column to a predicate that flags null values."""
        return {name: isnull(named(name)) for name in self.not_null}

    def length_tests(self) -> dict[str, Column]:
        """Map each length-limited column to a predicate that flags values over the limit."""
        return {
            name: length(named(name)) > limit for name, limit in self.max_length.items()
        }

    def has_null(self) -> Column:
        """Flag rows where any required column is null."""
        return any_of(self.null_tests().values())

    def is_too_long(self) -> Column:
        """Flag rows where any column exceeds its maximum length."""
        return coalesce(any_of(self.length_tests().values()), lit(False))


def count_violations(
    df: DataFrame, rules: TableConstraints, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``rule``, ``column_name`` and ``violations`` for every rule, including zero counts.

    Each ``group_cols`` group is validated independently. Key constraints count the rows (primary
    key) or distinct attribute combinations (unique) beyond the first for each key.
    """
    row_checks = [("not_null", *check) for check in rules.null_tests().items()]
    row_checks += [("max_length", *check) for check in rules.length_tests().items()]
    reports = [_count_row_violations(df, row_checks, group_cols)] if row_checks else []
    if rules.primary_key:
        reports.append(
            _count_key_violations(
                df, "primary_key", rules.primary_key, rules.primary_key, group_cols
            )
        )
    for key, attributes in rules.unique.items():
        checked_cols = [key, *attributes]
        distinct_rows = df.select(*group_cols, *map(named, checked_cols)).distinct()
        reports.append(
            _count_key_violations(
                distinct_rows, "unique", [key], checked_cols, group_cols
            )
        )
    if not reports:
        raise ValueError("There are no rules to check.")
    return reduce(DataFrame.unionByName, reports)


def count_orphans(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Count the total rows, orphan rows and orphan keys of ``df`` for each foreign key.

    ``parents`` maps each foreign key column to the single-column table of unique keys that it
    references. Rows are pre-aggregated by key, so hot keys do not skew the join.
    """
    reports = []
    for foreign_key, parent in parents.items():
        key_counts = df.groupBy(named(foreign_key).alias("key")).count()
        is_orphan = col("key").isNotNull() & col("parent_key").isNull()
        reports.append(
            key_counts.join(
                parent.toDF("parent_key"), col("key") == col("parent_key"), "left"
            ).agg(
                lit(foreign_key).alias("foreign_key"),
                zeroifnull(F.sum("count")).alias("rows"),
                zeroifnull(F.sum(when(is_orphan, col("count")))).alias("orphan_rows"),
                count_if(is_orphan).alias("orphan_keys"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


def _count_row_violations(
    df: DataFrame, checks: Sequence[tuple[str, str, Column]], group_cols: Sequence[str]
) -> DataFrame:
    counts = df.groupBy(*group_cols).agg(
        array(*(count_if(check) for _, _, check in checks)).alias("_n")
    )
    return counts.select(
        *group_cols,
        explode_records(
            {"rule": rule, "column_name": name, "violations": get("_n", index)}
            for index, (rule, name, _) in enumerate(checks)
        ),
    )


def _count_key_violations(
    df: DataFrame,
    rule: str,
    key_cols: Sequence[str],
    required_cols: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    is_complete = all_of(named(name).isNotNull() for name in required_cols)
    key_counts = df.groupBy(*group_cols, *map(named, key_cols)).agg(
        count_if(is_complete).alias("_copies")
    )
    return key_counts.groupBy(*group_cols).agg(
        lit(rule).alias("rule"),
        lit(", ".join(key_cols)).alias("column_name"),
        zeroifnull(F.sum(greatest(col("_copies") - 1, lit(0)))).alias("violations"),
    )
