from __future__ import annotations

import math
import zlib
from collections import defaultdict
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, median

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    extract_lowercase_words,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_matches_sql, values
from tillstar.llm import context_tree, duckdb_sql, queries
from tillstar.llm.scoring import score_texts


def iter_bit_contexts(text: str | None, depth: int):
    """Yield (bit prefix of the current byte, preceding bytes in reverse, bit) for each bit."""
    data = b"\xfe" * depth + " ".join(extract_lowercase_words(text)).encode() + b"\xff"
    for i in range(depth, len(data)):
        bits, context = f"{data[i]:08b}", data[i - depth : i][::-1]
        yield from ((bits[:n], context, int(bits[n])) for n in range(8))


def build_reference_scorer(train_texts: list[str | None], depth: int):
    """Build a reference context tree weighting (CTW) scorer.

    A bit's probability is the ratio of the root's weighted probability with and without that bit.
    """
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for prefix, context, bit in (
        sample for text in train_texts for sample in iter_bit_contexts(text, depth)
    ):
        for length in range(depth + 1):
            counts[prefix, context[:length]][bit] += 1
            children[prefix, context[:length]].add(context[: length + 1])

    @cache
    def weighted_log_prob(
        prefix: str, node: bytes, observation: tuple | None = None
    ) -> float:
        zeros, ones = counts[prefix, node]
        child_observations = dict.fromkeys(children[prefix, node])
        kt_log_prob = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
        )
        kt_log_prob -= math.log(math.pi)
        if observation:
            context, bit = observation
            kt_log_prob += math.log(((zeros, ones)[bit] + 0.5) / (zeros + ones + 1))
            child_observations[context[: len(node) + 1]] = observation
        if len(node) == depth:
            return kt_log_prob
        split_log_prob = sum(
            weighted_log_prob(prefix, child, obs)
            for child, obs in child_observations.items()
        )
        return max(kt_log_prob, split_log_prob) + math.log(
            (1 + math.exp(-abs(kt_log_prob - split_log_prob))) / 2
        )

    def score(text: str | None) -> float:
        bit_contexts = iter_bit_contexts(text, depth)
        log_probs = (
            weighted_log_prob(prefix, b"", (context, bit))
            - weighted_log_prob(prefix, b"")
            for prefix, context, bit in bit_contexts
        )
        return sum(log_probs) / math.log(10)

    return score


@pytest.mark.parametrize(("depth", "broadcast_keys"), [(1, 0), (3, 60)])
def test_scores_match_reference_implementation(
    spark, monkeypatch, depth, broadcast_keys
):
    monkeypatch.setattr(context_tree, "_GRAMS_AT_ONCE", 50_001)
    rows = [(n, generate_text(n), "ab"[n % 2]) for n in range(10)] + EDGE_CASE_ROWS
    docs = with_colliding_columns(documents(spark, rows), "trains", "words")
    scored_df = score_texts(
        docs, col("source") == "b", depth, max_broadcast_keys=broadcast_keys
    )
    train_texts = [text for _, text, source in rows if source != "b"]
    reference_scorer = build_reference_scorer(train_texts, depth)
    vocab = {w for t in train_texts for w in extract_lowercase_words(t)}
    expected = sorted(
        (reference_scorer(t), 1 + sum(w in vocab for w in extract_lowercase_words(t)))
        for _, t, _ in rows
    )
    actual = sorted(values(scored_df, "score", "n_known"))
    assert actual == [
        (pytest.approx(score, rel=1e-7), n_known) for score, n_known in expected
    ]


def test_unigram_scores_match_reference_sql_and_model_compresses_corpus(
    spark, data_dir, tmp_path
):
    docs = pq.read_table(f"{data_dir}/documents.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id in docs["doc_id"].to_pylist()
    ]
    folds = pa.table({"doc_id": docs["doc_id"], "held_out": held_out})
    pq.write_table(docs, tmp_path / "documents.parquet")
    pq.write_table(folds, tmp_path / "folds.parquet")
    scored_df = queries.language_model_scores(spark, data_dir)
    assert_matches_sql(
        scored_df.select(scored_df.columns[:6]),
        str(tmp_path),
        duckdb_sql.UNIGRAM_SCORES,
    )
    median_bits_per_byte = dict(
        scored_df.groupBy("held_out").agg(median("bits_per_byte")).collect()
    )
    assert median_bits_per_byte[False] < median_bits_per_byte[True] < 3


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    scored_df = score_texts(
        documents(spark, [(1, "Ab  c"), (2, None)]), lit(True)
    ).orderBy("doc_id")
    columns = (
        "n_bytes",
        "bits_per_byte",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
    )
    expected_bits = pytest.approx(8)
    assert values(scored_df, *columns) == [
        (5, expected_bits, 3, 0, 0, 0.0),
        (1, expected_bits, 1, 0, 0, 0.0),
    ]
    assert score_texts(documents(spark, []), lit(False)).isEmpty()
