"""A toxicity classifier regularized to reduce identity term bias.

Abuse often names its target, so a naive classifier learns to treat identity terms as toxic.
Counterfactual logit pairing (Garg et al., 2019) swaps the identity terms in the labelled sentences
and adds the change in score to the loss.

The model is a logistic regression on the presence of words and word stems. Its weights are
non-negative, so harmless text cannot dilute an insult, however long the document is. Spark samples
the rows, extracts features and counterfactual pairs, selects the most informative features, and
scores the corpus in one scan. A feature with strong univariate evidence is regularized towards its
own log odds ratio, so an insult gets weight even if it only co-occurs with others in training.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    arrow_udf,
    avg,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    from_json,
    greatest,
    lit,
    log,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tillstar.functions.columns import named
from tillstar.llm.batches import (
    SLICE_BYTES,
    WordCache,
    lengths_to_offsets,
    run_starts,
    text_slices,
)
from tillstar.llm.counterfactuals import (
    IDENTITY_TERMS,
    TERM,
    sentence_pairs,
    build_term_swaps,
)
from tillstar.llm.sparse_logistic import TrainingExamples, fit_weights, sigmoid
from tillstar.llm.text import let, null_to_empty, words
from tillstar.storage import materialize

THRESHOLD = 0.7

_STEM_LENGTHS = (4, 5, 6, 7)
_FEATURE_BITS = 31
_SHINGLE_WORDS = 5

# Prior log odds against any given feature being toxic.
_DOUBT = 7.0


class TrainingConfig(NamedTuple):
    """Training settings. ``max_documents`` and ``max_features`` limit what the driver collects."""

    max_documents: int = 20_000
    max_features: int = 1_000
    sparsity: float = 1.5
    pairing: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


DEFAULT_TRAINING_CONFIG = TrainingConfig()


class ToxicityModel(NamedTuple):
    """The intercept and the weight of each hashed feature, in log odds."""

    intercept: float
    weights: dict[int, float]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model on at most ``config.max_documents`` labelled documents, sampled by id hash.

    Null ids and null labels are dropped. An id with multiple labels is toxic if any of them is, and
    an id with multiple texts uses the lexicographically greatest. Exact duplicates and most near
    duplicates with the same label count once. Unless both classes are present, the model gives
    every text the smoothed fraction of toxic labels, or 0.5 if there are no labels.
    """
    labels_df = (
        labels.select(named(doc_id), named(label).cast("int") > 0)
        .toDF("id", "toxic")
        .dropna()
    )
    labels_df = labels_df.groupBy("id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = labels_df.orderBy(xxhash64("id"), "id").limit(config.max_documents)
    sample = materialize(
        docs.select(named(doc_id), null_to_empty(named(text)))
        .toDF("id", "text")
        .join(broadcast(sampled_labels), "id")
        .groupBy("id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy(_minhash(col("text")).alias("family"), "toxic")
        .agg(F.min(struct("id", "text")).alias("first"))
        .select("toxic", "first.*")
        .withColumn("features", _extract_features(col("text")))
    )
    screened = (
        _screen_features(sample).limit(config.max_features).toArrow().sort_by("feature")
    )
    vocabulary = screened["feature"].to_pylist()
    vocabulary_col = from_json(lit(str(vocabulary)), "array<int>")
    features_df = sample.select(
        "id", "toxic", array_intersect("features", vocabulary_col).alias("features")
    )
    pairs = _compute_pair_differences(sample, vocabulary, config.identity_terms)
    examples = _build_training_examples(
        features_df.toArrow().sort_by("id"), pairs.toArrow(), vocabulary, config.pairing
    )
    posterior = sigmoid(screened["evidence"].to_numpy() - _DOUBT)
    prior_weights = posterior * screened["log_odds"].to_numpy()
    l1_penalties = (1 - posterior) * config.sparsity
    intercept, weights = fit_weights(examples, prior_weights, l1_penalties)
    nonzero_weights = {
        feature: float(w)
        for feature, w in zip(vocabulary, weights, strict=True)
        if w > 0
    }
    return ToxicityModel(intercept, nonzero_weights)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, and ``predicted``, which is 1 if ``score >= threshold``.

    The score depends only on the full text. Null or empty text gets the model's lowest score.
    Duplicate rows are preserved, and existing ``score`` and ``predicted`` columns are overwritten.
    Empty input gives no rows.
    """
    features = np.array(sorted(model.weights), np.int32)
    weights = np.array([model.weights[feature] for feature in features.tolist()])

    @arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for matches in _iter_feature_lists(batches, frozenset(model.weights)):
            contributions = weights[
                np.searchsorted(features, matches.values.to_numpy())
            ]
            sums = np.bincount(
                matches.value_parent_indices().to_numpy(), contributions, len(matches)
            )
            yield pa.array(sigmoid(model.intercept + sums))

    scored = docs.withColumn("score", score_batches(named(text)))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _hash_terms(terms: Iterable[str]) -> set[int]:
    """Hash lowercased terms and their prefix stems, which match other forms of the same word."""
    names = []
    for term in terms:
        names += [
            term,
            *(term[:length] + "-" for length in _STEM_LENGTHS if length <= len(term)),
        ]
    return {zlib.crc32(name.encode()) % 2**_FEATURE_BITS for name in names}


def _iter_feature_lists(
    batches: Iterator[pa.Array], vocabulary: frozenset[int] | None = None
) -> Iterator[pa.ListArray]:
    """Yield each text's distinct features per batch, restricted to ``vocabulary`` if given."""
    find_terms = re.compile(TERM).findall

    def featurize_words(words: list[str]) -> pa.Array:
        word_hashes = (_hash_terms(find_terms(word.lower())) for word in words)
        filtered = [
            tuple(hashes if vocabulary is None else hashes & vocabulary)
            for hashes in word_hashes
        ]
        return pa.array(filtered, pa.list_(pa.int32()))

    def deduplicate(feature_lists: pa.ListArray) -> pa.ListArray:
        row_indices = feature_lists.value_parent_indices().to_numpy()
        packed_keys = np.sort(
            row_indices << _FEATURE_BITS | feature_lists.values.to_numpy()
        )
        row_indices, features = np.divmod(
            packed_keys[run_starts(packed_keys)], 2**_FEATURE_BITS
        )
        offsets = lengths_to_offsets(
            np.bincount(row_indices, minlength=len(feature_lists))
        )
        return pa.ListArray.from_arrays(offsets, features.astype(np.int32))

    cache = WordCache(featurize_words)
    for texts in batches:
        slices = text_slices(texts, 2 * SLICE_BYTES)
        yield pa.concat_arrays(
            [deduplicate(cache.joined(texts[row_slice])) for row_slice in slices]
        )


def _extract_features(text: Column) -> Column:
    @arrow_udf("array<int>")
    def featurize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _iter_feature_lists(batches)

    return featurize_batches(text)


def _minhash(text: Column) -> Column:
    """Compute a MinHash, whose collision probability is the Jaccard similarity of the shingles."""

    def hash_shingles(all_words: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(all_words) - _SHINGLE_WORDS + 1, lit(1))
        )
        return transform(
            starts, lambda pos: xxhash64(F.slice(all_words, pos, _SHINGLE_WORDS))
        )

    return array_min(let(words(text), hash_shingles))


def _screen_features(sample: DataFrame) -> DataFrame:
    """Rank toxicity-associated features, with ``log_odds``, by descending log-likelihood ratio."""
    base_rate = lit(sample.agg(avg(col("toxic").cast("int"))).first()[0]).cast("double")
    toxic, clean = col("toxic"), col("clean")

    def compute_llr_term(count: Column, class_rate: Column) -> Column:
        return zeroifnull(count * log(try_divide(count, class_rate * (toxic + clean))))

    evidence = compute_llr_term(toxic, base_rate) + compute_llr_term(
        clean, 1 - base_rate
    )
    log_odds = log(
        try_divide((toxic + 0.5) * (1 - base_rate), (clean + 0.5) * base_rate)
    )
    return (
        sample.select("toxic", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(count_if(toxic).alias("toxic"), count_if(~toxic).alias("clean"))
        .filter((toxic > 1) & (toxic > base_rate * (toxic + clean)))
        .select("feature", evidence.alias("evidence"), log_odds.alias("log_odds"))
        .orderBy(desc("evidence"), "feature")
    )


def _compute_pair_differences(
    sample: DataFrame, vocabulary: list[int], identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Count sentence pairs by the features ``lost`` and ``gained`` in an identity term swap."""
    swaps = build_term_swaps(identity_terms)
    vocabulary_set = frozenset(vocabulary)
    feature_list_type = pa.list_(pa.int32())
    schema = pa.schema({"lost": feature_list_type, "gained": feature_list_type})

    def iter_differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in (text.as_py() for batch in batches for text in batch["text"]):
            changes = []
            for pair in sentence_pairs(text, swaps):
                before, after = (_hash_terms(terms) & vocabulary_set for terms in pair)
                if before != after:
                    changes.append((sorted(before - after), sorted(after - before)))
            if changes:
                yield pa.record_batch(list(zip(*changes, strict=True)), schema)

    pairs = sample.select("text").mapInArrow(
        iter_differences, "lost array<int>, gained array<int>"
    )
    return pairs.groupBy("lost", "gained").count().orderBy("lost", "gained")


def _build_training_examples(
    docs: pa.Table, pairs: pa.Table, vocabulary: list[int], pair_weight: float
) -> TrainingExamples:
    """Build the training matrix, with documents followed by counterfactual pairs.

    Each pair is encoded as the feature difference of its sentences, with label 0.5. Its log loss
    is minimal when both sentences score the same, and grows with the gap between their log odds.
    """
    feature_lists = [docs["features"], pairs["lost"], pairs["gained"]]
    row_indices = [
        pc.list_parent_indices(column.combine_chunks()).to_numpy()
        for column in feature_lists
    ]
    sizes = list(map(len, row_indices))
    features = np.concatenate(
        [pc.list_flatten(column).to_numpy() for column in feature_lists]
    )
    return TrainingExamples(
        rows=np.concatenate(row_indices) + np.repeat([0, len(docs), len(docs)], sizes),
        columns=np.searchsorted(vocabulary, features),
        signs=np.repeat([1.0, 1.0, -1.0], sizes),
        labels=np.concatenate([docs["toxic"].to_numpy(), np.full(len(pairs), 0.5)]),
        importance=np.concatenate(
            [np.ones(len(docs)), pair_weight * pairs["count"].to_numpy()]
        ),
        with_intercept=len(docs),
    )
