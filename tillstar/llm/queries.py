"""Queries that run each corpus operator with production settings on a data folder's full tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, lit, lower, lpad

from tillstar.llm import (
    boilerplate,
    mixing,
    quality,
    recipe,
    scoring,
    toxicity,
    warc,
    wordpiece,
)
from tillstar.llm.frames import read_corpus
from tillstar.llm.neighbours import nearest_neighbours
from tillstar.llm.simhash import near_duplicate_groups
from tillstar.llm.text import is_holdout
from tillstar.llm.tokenizing import tokenizer_path
from tillstar.storage import resolve_output_folder


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, and the target for its source."""
    plan = mixing.plan_mix(
        read_corpus(spark, data_dir, "documents"), **recipe.MIX_CONFIG
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality measures, failed rules, and whether it passes the filter."""
    assessed = quality.assess_quality(read_corpus(spark, data_dir, "documents"))
    base_rules = lit([rule.measure for rule in quality.BASE_RULES])
    base_failed = arrays_overlap("failed_rules", base_rules).alias("base_failed")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return assessed.select("doc_id", *count_cols, base_failed, "kept", "failed_rules")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents, pack them into training sequences, and return the manifest."""
    return recipe.packing_manifest(read_corpus(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = is_holdout(col("doc_id"), 3)
    model = toxicity.fit_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove site-level boilerplate lines from each document, using ``source`` as the host."""
    docs = read_corpus(spark, data_dir, "documents")
    cleaned = boilerplate.remove_boilerplate(docs, host=col("source"))
    return cleaned.select("doc_id", "source", "text", "n_removed_lines")


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with payload deduplication, then read back the record index."""
    folder = f"{resolve_output_folder(spark, output)}/archives"
    warc.write_archives(
        warc.build_page_chunks(read_corpus(spark, data_dir, "pages")), folder
    )
    records = warc.build_record_index(warc.read_archives(spark, folder))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using greedy WordPiece tokenization."""
    vocabulary = wordpiece.read_vocabulary(tokenizer_path(recipe.WORD_PIECE_VOCABULARY))
    token_counts = wordpiece.count_tokens(
        read_corpus(spark, data_dir, "documents"), vocabulary
    )
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log-likelihood, holding out a fifth of the documents from training."""
    docs = read_corpus(spark, data_dir, "documents")
    return scoring.score_texts(docs, held_out=is_holdout(col("doc_id"), 5))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding, excluding self-matches."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)
