"""Document-level language model scoring using context-tree weighting and a unigram baseline."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10, when, zeroifnull

from tillstar.functions.columns import named
from tillstar.llm.batches import split_words
from tillstar.llm.context_tree import DEPTH, fit_context_tree
from tillstar.llm.key_tables import MAX_BROADCAST_KEYS, KeyTable, count_keys, sum_values
from tillstar.schema import TEXT
from tillstar.storage import materialize

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
_PSEUDO_COUNT = 0.5


def score_texts(
    docs: DataFrame,
    held_out: Column,
    depth: int = DEPTH,
    doc_id: str = "doc_id",
    text: str = "text",
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score every row. The output columns are:

    - ``doc_id`` and ``held_out``;
    - ``score``, the log10 probability of the text under :mod:`tillstar.llm.context_tree`, with the
      number of bytes predicted (``n_bytes``) and their code length (``bits_per_byte``);
    - ``base_score``, the log10 probability under a unigram model with add-0.5 smoothing, with the
      text's token count (``n_tokens``), how many of those were seen in training (``n_known``), and
      the total training token count (``train_tokens``). End-of-text counts as a token.

    Null or blank text is scored as end-of-text alone, and long text is not truncated. A null
    ``held_out`` is treated as false. Rows are not deduplicated by id for training or scoring. With
    no training rows, each byte costs 8 bits. Other columns are ignored, and empty input returns no
    rows. ``max_broadcast_keys`` affects only the query plan.
    """
    is_train = ~coalesce(held_out, lit(False))
    texts = docs.select(named(doc_id), named(text), is_train).toDF(
        "doc_id", "text", "trains"
    )
    counts = materialize(count_keys(texts, _extract_tokens, TEXT))
    is_seen = col("count") > 0
    train_tokens, vocab_size = counts.agg(
        zeroifnull(F.sum("count")), count_if(is_seen)
    ).first()
    unseen_score = math.log10(
        _PSEUDO_COUNT / (train_tokens + _PSEUDO_COUNT * (vocab_size + 1))
    )
    score_delta = when(is_seen, log10(col("count") / _PSEUDO_COUNT + 1))
    models = {
        "words": KeyTable(_extract_tokens, counts.withColumn("value", score_delta)),
        "bytes": fit_context_tree(texts, depth),
    }
    return sum_values(texts, models, max_broadcast_keys).select(
        "doc_id",
        (~col("trains")).alias("held_out"),
        col("words.keys").alias("n_tokens"),
        col("words.found").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("words.keys") * unseen_score + col("words.total")).alias("base_score"),
        col("bytes.total").alias("score"),
        col("bytes.keys").alias("n_bytes"),
        (-col("bytes.total") * math.log2(10) / col("bytes.keys")).alias(
            "bits_per_byte"
        ),
    )


def _extract_tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    words = split_words(pc.ascii_lower(texts))
    offsets = words.offsets.to_numpy()
    num_words = len(words.values)
    token_indices = np.insert(np.arange(num_words), offsets[1:], num_words)
    tokens = pa.concat_arrays([words.values, pa.array([_END_TOKEN])])
    yield np.diff(offsets) + 1, tokens.take(token_indices)
