from __future__ import annotations

import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_colliding_columns
from tests.support import assert_same_rows, values
from tillstar.llm import packing, queries, recipe
from tillstar.llm.genetic import Island
from tillstar.llm.packing import SearchConfig, assemble_sequences, pack
from tillstar.llm.tokenizing import tokenize_documents, tokenizer_path
from tillstar.session import setting


def reference_pieces(rows, file_name: str, max_tokens: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(file_name))
    tokenizer.encode_special_tokens = True
    pieces = []
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            chunk = token_ids[start : start + max_tokens]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return pieces


def validated_sequence_lengths(rows, capacity: int) -> list[int]:
    """Return the sequence lengths, asserting each sequence is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@pytest.mark.parametrize(
    ("file_name", "by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_pieces_match_full_text_tokenization(spark, file_name, by_word):
    rng = random.Random(1)
    alphabet = "aJsÍßÿΣİ7.,')×  \n\u030c\u00a0"
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(alphabet, k=300))) for n in range(60)
    ]
    docs = with_colliding_columns(documents(spark, rows), "ids")
    pieces = tokenize_documents(
        docs, tokenizer_path(file_name), 100, end_id=1, by_word=by_word
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "4"):
        assert_same_rows(pieces.collect(), reference_pieces(rows, file_name, 100))


def test_corpus_packs_into_near_minimal_sequence_count(spark, data_dir):
    rows = queries.packed_sequences(spark, data_dir).collect()
    docs = values(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text")
    expected = reference_pieces(docs, recipe.TRAINING_TOKENIZER, 4096)
    assert_same_rows(
        [row[:5] for row in rows], [(*p[:4], zlib.crc32(p[4])) for p in expected]
    )
    sequence_lengths = validated_sequence_lengths(rows, 4096)
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1


def test_sequences_contain_each_piece_at_its_offset(spark):
    tokenizer_file = tokenizer_path(recipe.TRAINING_TOKENIZER)
    packed_df = pack(
        tokenize_documents(
            documents(spark, EDGE_CASE_ROWS), tokenizer_file, 512, 1, by_word=True
        ),
        512,
    )
    sequences = dict(values(assemble_sequences(packed_df), "sequence_id", "ids"))
    rows = packed_df.collect()
    assert sum(map(len, sequences.values())) == 4 * sum(
        validated_sequence_lengths(rows, 512)
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_genetic_search_outperforms_best_fit_decreasing(spark):
    # Greedy packing pairs the 44s; the optimal solution packs each 44 with a 32 and a 24.
    pieces = spark.range(36).withColumn(
        "length", lit([44, 32, 24])[col("id").cast("int") % 3]
    )
    greedy_df = pack(
        pieces, 100, SearchConfig(islands=1, epochs=1, children_per_epoch=0)
    )
    genetic_df = pack(pieces, 100, SearchConfig(children_per_epoch=300))
    assert len(validated_sequence_lengths(greedy_df.collect(), 100)) == 13
    assert validated_sequence_lengths(genetic_df.collect(), 100) == [100] * 12


def test_best_individual_migrates_to_next_island():
    columns = {
        "shard": [0],
        "island": [2],
        "lengths": [[24, 32, 44] * 12],
        "packing": [None],
    }
    *population, migrant = packing._evolve(
        pa.table(columns), 100, SearchConfig(), epoch=0
    )
    assert {row["island"] for row in population} == {2} and migrant["island"] == 0
    assert (migrant["bins"], migrant["evenness"]) == min(
        (r["bins"], r["evenness"]) for r in population
    )


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 50), min_size=1, max_size=60), st.integers(0, 99))
def test_every_offspring_is_a_valid_packing(lengths, seed):
    island = Island(np.array(lengths), 50, np.random.default_rng(seed))
    [greedy], one_per_bin = island.evolve([], size=2, children=0), np.arange(
        len(lengths)
    )
    for child in (
        island.cross(greedy, one_per_bin),
        island.cross(one_per_bin, greedy),
        island.mutate(greedy),
    ):
        assert set(child) == set(range(child.max() + 1))
        assert np.bincount(child, lengths).max() <= 50


def test_duplicate_rows_are_distributed_across_shards_deterministically(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "_COPIES_PER_ROW", 70)
    doc_id = when(col("id") >= 200, col("id"))
    pieces = spark.range(500).select(
        doc_id.alias("doc_id"), (doc_id * 7 % 60).alias("length")
    )
    pieces = with_colliding_columns(pieces, "shard", "slot", "bin", "offset")
    config = SearchConfig(pieces_per_shard=100)
    first_run, second_run = (
        pack(pieces.repartition(n), 64, config).collect() for n in (1, 4)
    )
    assert_same_rows(first_run, second_run)
    sequence_lengths = validated_sequence_lengths(first_run, 64)
    assert (
        len(first_run) == 500
        and len(sequence_lengths) <= 1.1 * sum(sequence_lengths) / 64
    )
    duplicates = [row for row in first_run if row.doc_id is None]
    assert sorted(row.copy for row in duplicates) == list(range(200))
    assert max(Counter(row.sequence_id % 5 for row in duplicates).values()) < 70


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert recipe.training_sequences(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack(spark.range(7).toDF("length"), 4)
