from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_colliding_columns
from tests.support import assert_same_rows, values
from tillstar.llm import batches, queries, recipe
from tillstar.llm.tokenizing import tokenizer_path
from tillstar.llm.wordpiece import build_automaton, count_tokens, read_vocabulary

WORD_STRATEGY = st.text("abé", min_size=1, max_size=5)


def backtracking_count(word: str, vocabulary: set[str]) -> int | None:
    num_pieces = 0
    while word:
        prefix = "##" if num_pieces else ""
        match_ends = [
            end for end in range(1, len(word) + 1) if prefix + word[:end] in vocabulary
        ]
        if not match_ends:
            return None
        num_pieces, word = num_pieces + 1, word[match_ends[-1] :]
    return num_pieces


def library_counts(rows, vocabulary: list[str]) -> list[tuple]:
    ids = {piece: n for n, piece in enumerate(["[UNK]", *vocabulary])}
    tokenizer = Tokenizer(
        models.WordPiece(ids, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    encoded = ((row[0], tokenizer.encode(row[1] or "")) for row in rows)
    return [
        (doc_id, len(set(e.word_ids)), len(e.ids), e.ids.count(0))
        for doc_id, e in encoded
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.sets(WORD_STRATEGY),
    st.sets(WORD_STRATEGY),
    st.lists(st.lists(WORD_STRATEGY, min_size=1, max_size=4)),
)
def test_automaton_matches_backtracking_reference(prefixes, continuations, words):
    vocabulary = (
        prefixes | {"##" + piece for piece in continuations} | {"a", "##a", "##b"}
    )
    automaton = build_automaton(vocabulary)
    for word in map("".join, words):
        assert automaton.count_pieces(word) == backtracking_count(word, vocabulary)


def test_token_counts_match_reference_tokenizer(spark, data_dir):
    vocabulary = read_vocabulary(tokenizer_path(recipe.WORD_PIECE_VOCABULARY))
    docs = values(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text")
    counts_df = queries.word_piece_counts(spark, data_dir)
    assert_same_rows(counts_df.collect(), library_counts(docs, vocabulary))


def test_count_tokens_handles_edge_cases(spark, tmp_path):
    vocabulary = ["zz", "##zz", "ba", "##de", "the", "'", "##é", *"abdefgikl"]
    (tmp_path / "vocab.txt").write_text("\n".join(vocabulary) + "\n", encoding="utf-8")
    docs = with_colliding_columns(
        documents(spark, EDGE_CASE_ROWS), "counts", "n_tokens"
    )
    counts_df = count_tokens(docs, read_vocabulary(str(tmp_path / "vocab.txt")))
    # Hardcode document 906: the reference tokenizer takes cubic time on its single long word.
    expected = library_counts(
        [row for row in EDGE_CASE_ROWS if row[0] != 906], vocabulary
    )
    expected.append((906, 1, 10_000, 0))
    assert_same_rows(
        values(counts_df, "doc_id", "n_words", "n_tokens", "n_unknown"), expected
    )
    assert set(values(counts_df, "counts")) == {"mine"}
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()


def test_full_cache_recomputes_uncached_words_correctly(monkeypatch):
    monkeypatch.setattr(batches, "_MEMO_BYTES", 200)
    cache_misses = []

    def compute_lengths(words: list[str]) -> pa.Array:
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int32())

    cache = batches.WordCache(compute_lengths)
    words = ["x" * n for n in range(1, 40)]
    for _ in range(3):
        assert cache(pa.array(words * 2)).to_pylist() == list(range(1, 40)) * 2
    assert (cache_misses.count(words[0]), cache_misses.count(words[-1])) == (1, 3)
