"""Small test corpora. All text, names and insults are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstar.schema import BIGINT, TEXT, struct_of
from tillstar.session import create_small_dataframe

DOCUMENT_SCHEMA = struct_of(doc_id=BIGINT, text=TEXT, source=TEXT)

# Column names that the operators use internally for temporary columns.
COLLIDING_COLUMN_NAMES = (
    "key row _row _salt _spread size count report banned first root node extra".split()
)

_SYLLABLES = "ba de fi go ku la me ni po ru sa té vo zü".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int = 80, per_line: int = 20) -> str:
    """Generate random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.2:
            return rng.choice(["the", "of", "and", "with"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    line_starts = range(0, n_words, per_line)
    return "\n".join(
        " ".join(generate_word() for _ in range(min(per_line, n_words - start)))
        for start in line_starts
    )


# Nulls in every column, blank and very long texts, unusual whitespace, and duplicate rows and ids.
EDGE_CASE_ROWS = [
    (900, None, "a"),
    (901, "", None),
    (902, " \t\r\n\x0b\x0c", "a"),
    (903, "One", "b"),
    (904, "ÉCOLE  Straße x\x1cy\r\n\n😀 é it's <|endoftext|> 中文", "é"),
    (905, generate_text(905, 30_000), "b"),
    (906, "z" * 20_000, "a"),
    (907, generate_text(907), None),
    (907, generate_text(907), None),
    (908, generate_text(908), "b"),
    (908, generate_text(909), "b"),
    (None, generate_text(910), "a"),
    (None, None, None),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    return create_small_dataframe(
        spark, ((*row, "a")[:3] for row in rows), DOCUMENT_SCHEMA
    ).repartition(n_partitions)


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*COLLIDING_COLUMN_NAMES, *extra_columns)}
    )


def extract_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def extract_lowercase_words(text: str | None) -> list[str]:
    return extract_words((text or "").translate(_LOWER))
