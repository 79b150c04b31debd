from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_colliding_columns,
    extract_words,
)
from tests.support import assert_matches_sql, assert_same_rows, executed_plan, values
from tillstar.llm import duckdb_sql, queries
from tillstar.llm.quality import Rule, assess_quality, filter_by_quality

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str | None) -> tuple:
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "A", "#", "ab", " ", " ", "\n", "\r\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(120)
    ] + EDGE_CASE_ROWS
    quality_df = assess_quality(documents(spark, rows)).select("doc_id", *COUNT_COLUMNS)
    assert_same_rows(
        quality_df.collect(), [(row[0], *reference_counts(row[1])) for row in rows]
    )


def test_counts_match_reference_sql(spark, data_dir):
    counts_df = queries.quality_verdicts(spark, data_dir).drop("kept", "failed_rules")
    assert_matches_sql(counts_df, data_dir, duckdb_sql.QUALITY_COUNTS)


def test_each_rule_rejects_text_that_violates_it(spark):
    valid_text = generate_text(1, 100, per_line=10)
    # The low-quality samples are synthetic, created by corrupting one valid text.
    texts_by_rule = {
        None: valid_text,
        "n_words": generate_text(1, 49),
        "repeat_word_ratio": " ".join(extract_words(valid_text) * 2),
        "mean_word_length": valid_text.replace("a", "a" * 30),
        "symbol_ratio": valid_text.replace("ba", "b#"),
        "stop_word_ratio": " ".join(word + "x" for word in extract_words(valid_text)),
        "dup_line_ratio": valid_text + "\nmore" * 14,
        "bullet_line_ratio": "- " + valid_text.replace("\n", "\n - "),
        "ellipsis_line_ratio": valid_text.replace("\n", "...\n"),
    }
    quality_df = assess_quality(
        documents(spark, enumerate(texts_by_rule.values()))
    ).orderBy("doc_id")
    expected = [([rule], False) if rule else ([], True) for rule in texts_by_rule]
    assert values(quality_df, "failed_rules", "kept") == expected


def test_rule_bounds_are_inclusive(spark):
    docs = documents(spark, [(n, generate_text(n, n)) for n in (49, 50, 60, 61)])
    assert sorted(
        values(filter_by_quality(docs, [Rule("n_words", 50, 60)]), "doc_id")
    ) == [50, 60]
    assert filter_by_quality(docs, rules=[]).count() == 4
    with pytest.raises(ValueError, match="length"):
        assess_quality(docs, [Rule("length", 1)])


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    docs = with_colliding_columns(documents(spark, EDGE_CASE_ROWS), "kept")
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(values(filtered_df, "doc_id")) == {905: 1, 907: 2, 908: 2, None: 1}
    assert set(values(assess_quality(docs), "report", "kept")) == {
        ("mine", True),
        ("mine", False),
    }
    assert assess_quality(documents(spark, [])).isEmpty()


def test_plan_has_no_python_udf_or_shuffle_and_splits_words_once(spark, data_dir):
    plan = executed_plan(
        assess_quality(spark.read.parquet(f"{data_dir}/documents.parquet")).filter(
            "kept"
        )
    )
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count("split(") == 1
