"""Byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is split into eight binary decisions, each with a context tree over the preceding bytes.
Every node computes a Krichevsky-Trofimov (KT) estimate from its counts and mixes it with its
children's, weighted by their likelihood on the training texts. The model is fixed during scoring,
so a byte's probability depends only on the n-gram ending in it and is computed once per distinct
n-gram. The number of rows per node is bounded by the alphabet, not by the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    exp,
    explode,
    getbit,
    greatest,
    lit,
    log,
    log10,
    log1p,
    shiftright,
    when,
)

from tillstar.llm.batches import lengths_to_offsets, split_words
from tillstar.llm.key_tables import KeyTable, count_keys
from tillstar.schema import BIGINT
from tillstar.storage import materialize

DEPTH = 4
MAX_DEPTH = 6

# Neither byte occurs in UTF-8. START pads the context before a text; END is predicted at its end.
START, END = b"\xfe", b"\xff"

_WINDOW_BYTES = 8
_GRAMS_AT_ONCE = 1_200_000
_STIRLING_SHIFT = 6


def fit_context_tree(texts: DataFrame, depth: int = DEPTH) -> KeyTable:
    """Compute the log10 probability of the last byte of every n-gram in the ``text`` column.

    Only rows where ``trains`` is true contribute to the counts. Each text is modelled as its words,
    ASCII-lowercased and joined by single spaces, followed by an end marker.
    """
    if not 1 <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must lie between 1 and {MAX_DEPTH} bytes.")
    extract = partial(_extract_ngrams, depth=depth)
    ngram_counts = materialize(count_keys(texts, extract, BIGINT))
    return KeyTable(extract, materialize(_log_probabilities(ngram_counts, depth)))


def _extract_ngrams(
    texts: pa.Array, depth: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Pack each byte and its ``depth`` preceding bytes into a big-endian integer."""
    normalized = pc.binary_join(split_words(pc.ascii_lower(texts)), " ").cast(
        pa.binary()
    )
    pad_length = _WINDOW_BYTES - 1
    padded = pc.binary_join_element_wise(START * pad_length, normalized, END, b"")
    data = padded.buffers()[2]
    ends = lengths_to_offsets(pc.binary_length(padded).to_numpy()) - pad_length
    windows = np.ndarray((ends[-1],), ">i8", data, strides=(1,))
    last_bytes = np.frombuffer(data, np.uint8, ends[-1], pad_length)
    for start in range(0, len(windows), _GRAMS_AT_ONCE):
        stop = start + _GRAMS_AT_ONCE
        sizes = ends[1:].clip(start, stop) - (ends[:-1] + pad_length).clip(start, stop)
        is_predicted = last_bytes[start:stop] != START[0]
        ngrams = windows[start:stop].astype(np.int64)[is_predicted]
        yield sizes, pa.array(ngrams & (256 ** (depth + 1) - 1))


def _log_probabilities(ngram_counts: DataFrame, depth: int) -> DataFrame:
    """Evaluate all context trees bottom-up, with one row per n-gram and binary decision.

    ``chance`` is the running probability of the row's bit. ``share`` is the node's log weighted
    probability divided evenly among its rows, so summing it within a parent node gives the total
    over that node's children.
    """
    byte = col("key").bitwiseAND(255)
    bit_position = col("place")
    context_cols = {
        f"back{n}": shiftright("key", 8 * n).bitwiseAND(255)
        for n in range(1, depth + 1)
    }
    rows = ngram_counts.withColumn("place", explode(lit(list(range(8))))).select(
        *ngram_counts.columns,
        call_function("shiftright", byte + 256, bit_position + 1)
        .cast("int")
        .alias("tree"),
        (getbit(byte, bit_position) == 1).alias("bit"),
    )
    # Reuse a single shuffle and sort for every depth except the root.
    rows = rows.withColumn("back1", context_cols["back1"]).repartition("tree", "back1")
    rows = rows.withColumns(
        {name: context_cols[name] for name in list(context_cols)[1:]}
    )
    for length in range(depth, 0, -1):
        node_window = Window.partitionBy("tree", *list(context_cols)[:length])
        sums = _node_sums(is_leaf=length == depth)
        rows = _apply_context_weighting(
            rows.withColumns(
                {name: value.over(node_window) for name, value in sums.items()}
            )
        )
    rows = materialize(rows.drop(*context_cols))
    sums = (value.alias(name) for name, value in _node_sums(is_leaf=False).items())
    # Safe to broadcast: there are only 255 trees, one per bit prefix of a byte.
    roots = broadcast(rows.groupBy("tree").agg(*sums))
    return (
        _apply_context_weighting(rows.join(roots, "tree"))
        .groupBy("key", "occurrences")
        .agg(F.sum(log10("chance")).alias("value"))
    )


def _node_sums(is_leaf: bool) -> dict[str, Column]:
    sums = {
        "ones": F.sum(when(col("bit"), col("count")).otherwise(0)),
        "seen": F.sum("count"),
        "rows": count("*"),
    }
    return sums if is_leaf else sums | {"children": F.sum("share")}


def _apply_context_weighting(rows: DataFrame) -> DataFrame:
    """Mix each node's KT estimate with its children's, weighted by their posterior odds."""
    ones, total = col("ones"), col("seen")
    bit_prob = (when(col("bit"), ones).otherwise(total - ones) + 0.5) / (total + 1)
    log_numerator = _log_gamma(ones + 0.5) + _log_gamma(total - ones + 0.5)
    log_estimate = log_numerator - _log_gamma(total + 1.0) - math.log(math.pi)
    rows = rows.withColumn("own", when(total > 0, log_estimate).otherwise(0.0))
    weighted_log_prob = kt_log_prob = col("own")
    if "children" in rows.columns:
        log_odds = col("children") - kt_log_prob
        kt_weight = 1 / (1 + exp(log_odds))
        bit_prob = kt_weight * bit_prob + (1 - kt_weight) * col("chance")
        weighted_log_prob = (
            greatest(kt_log_prob, "children")
            + log1p(exp(-F.abs(log_odds)))
            - math.log(2)
        )
    rows = rows.withColumns(
        {"chance": bit_prob, "share": weighted_log_prob / col("rows")}
    )
    return rows.drop("ones", "seen", "rows", "children", "own")


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma, which Spark lacks, to nine places using a shifted Stirling series.

    More terms make the generated method too long for the JVM to compile, and seven times slower.
    """
    z = x + _STIRLING_SHIFT
    series = (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    rising_factorial = math.prod(x + step for step in range(_STIRLING_SHIFT))
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )
