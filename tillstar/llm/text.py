"""Column expressions for document text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    crc32,
    lit,
    regexp_extract_all,
    split,
    transform,
)

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def lines(text: Column) -> Column:
    """Split the text on line feeds, keeping blank lines."""
    return split(null_to_empty(text), "\n")


def has_word(text: Column) -> Column:
    """Return whether the text contains anything other than ASCII whitespace."""
    return null_to_empty(text).rlike(WORD_PATTERN)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Inside a lambda, Spark would otherwise re-evaluate it for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def is_holdout(row_id: Column, num_folds: int) -> Column:
    """Hash the row id into ``num_folds`` folds and return whether it is in the holdout fold."""
    return (crc32(row_id.cast("string")) % num_folds).eqNullSafe(1)
