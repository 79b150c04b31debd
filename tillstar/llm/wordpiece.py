"""Count WordPiece tokens in linear time without materializing the tokens.

Greedy longest-match tokenization normally backtracks after every token. The automaton from Song et
al., "Fast WordPiece Tokenization" (2021), avoids this: when the vocabulary trie has no matching
edge, it pops the completed tokens and follows a failure link. Only the token count is tracked
here. The job is a single projection; the automaton, bounded by the vocabulary size, is broadcast.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tillstar.functions.columns import named
from tillstar.llm.batches import (
    SLICE_BYTES,
    WordCache,
    lengths_to_offsets,
    split_words,
    text_slices,
)
from tillstar.llm.frames import unique_column_name

CONTINUATION_PREFIX = "##"

_WORD_START = "▁"
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_SEGMENT_PATTERN = rf"[{_PUNCTUATION}]|[^\s{_PUNCTUATION}]+"
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
_START, _WITHIN, _NOWHERE = 0, 1, -1


class Automaton(NamedTuple):
    """The edges, failure link and failure pop count of each trie node."""

    edges: list[dict[str, int]]
    links: list[int]
    pops: list[int]

    def count_pieces(self, word: str) -> int | None:
        """Return the greedy token count of a non-empty word, or None if it cannot be tokenized."""
        edges, links, pops = self
        node, num_pieces = _START, 0
        for char in word:
            while char not in edges[node]:
                num_pieces = num_pieces + pops[node]
                node = links[node]
                if node == _NOWHERE:
                    return None
            node = edges[node][char]
        while node not in (_WITHIN, _NOWHERE):
            num_pieces = num_pieces + pops[node]
            node = links[node]
        return num_pieces if node == _WITHIN else None


def read_vocabulary(path: str) -> list[str]:
    """Read a vocabulary from a text file (one token per line) or a SentencePiece ``.model``."""
    if not path.endswith(".model"):
        return Path(path).read_text("utf-8").split("\n")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    ids = (
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    )
    return [
        piece[1:] if piece.startswith(_WORD_START) else CONTINUATION_PREFIX + piece
        for piece in map(model.id_to_piece, ids)
    ]


def build_automaton(vocabulary: Iterable[str]) -> Automaton:
    """Build the automaton from a vocabulary whose continuation tokens start with ``##``."""
    edges: list[dict[str, int]] = [{}, {}]
    terminal_nodes = set()
    for piece in vocabulary:
        node = _WITHIN if piece.startswith(CONTINUATION_PREFIX) else _START
        for char in piece.removeprefix(CONTINUATION_PREFIX):
            if char not in edges[node]:
                edges[node][char] = len(edges)
                edges.append({})
            node = edges[node][char]
        terminal_nodes.add(node)
    links = [_NOWHERE] * len(edges)
    pops = [0] * len(edges)
    queue = deque([_START, _WITHIN])
    while queue:
        parent = queue.popleft()
        for char, node in edges[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                links[node], pops[node] = _WITHIN, 1
                continue
            link, num_pops = links[parent], pops[parent]
            while link != _NOWHERE and char not in edges[link]:
                link, num_pops = links[link], num_pops + pops[link]
            if link != _NOWHERE:
                links[node], pops[node] = edges[link][char], num_pops
    return Automaton(edges, links, pops)


def count_tokens(
    docs: DataFrame, vocabulary: Iterable[str], text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown``, counted over each document's full text.

    Words are split on whitespace, and each punctuation mark counts as a word. Case is preserved.
    A word that cannot be tokenized counts as one unknown token; there is no word length limit.
    Null and blank texts have zero counts. Rows are processed independently, so duplicates are
    preserved and empty input gives empty output. Existing columns with these names are overwritten.
    """
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(
        tuple(build_automaton(vocabulary))
    )

    @arrow_udf(", ".join(f"{name} long" for name in _COUNT_COLUMNS))
    def count_word_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = Automaton(*broadcast_automaton.value)
        cache = WordCache(lambda runs: _count_run_tokens(automaton, runs))
        for texts in batches:
            slices = text_slices(texts, 2 * SLICE_BYTES)
            yield pa.concat_arrays(
                [_count_text_tokens(texts[row_slice], cache) for row_slice in slices]
            )

    temp_col = unique_column_name(docs, "counts")
    with_counts = docs.withColumn(temp_col, count_word_pieces(named(text_col)))
    return with_counts.withColumns(
        {name: col(temp_col)[name] for name in _COUNT_COLUMNS}
    ).drop(temp_col)


def _count_run_tokens(automaton: Automaton, runs: list[str]) -> pa.StructArray:
    """Count the words, tokens and unknown tokens in each run of non-whitespace characters."""
    find_words = regex.compile(_SEGMENT_PATTERN).findall
    totals = []
    for run in runs:
        counts = [automaton.count_pieces(word) for word in find_words(run)]
        totals.append(
            (len(counts), sum(count or 1 for count in counts), counts.count(None))
        )
    return pa.array(totals, pa.struct([(name, pa.int32()) for name in _COUNT_COLUMNS]))


def _count_text_tokens(texts: pa.Array, cache: WordCache) -> pa.StructArray:
    runs = split_words(texts)
    offsets = runs.offsets.to_numpy()
    sums = [
        np.diff(lengths_to_offsets(count.to_numpy())[offsets])
        for count in cache(runs.values).flatten()
    ]
    return pa.StructArray.from_arrays(sums, _COUNT_COLUMNS)
