"""Pipeline that turns raw documents into packed training sequences. Part of ``tillstar.llm``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input schema, including any extra columns. Null text is treated
as empty, long texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tillstar.llm import boilerplate, mixing, quality, recipe, simhash
from tillstar.llm.frames import read_corpus
from tillstar.llm.text import has_word
from tillstar.session import build_session
from tillstar.storage import resolve_output_folder, remove_working_folders, write_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty or fail a quality rule. Duplicate rows get the same result."""
    return quality.filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source, then drop documents with no remaining words.

    ``n_chars`` is recomputed. Null sources are treated as one host, and duplicate rows are kept.
    """
    cleaned_df = boilerplate.remove_boilerplate(docs, host=col("source"), count_as=None)
    n_chars = length("text").cast("long")
    return cleaned_df.filter(has_word(col("text"))).withColumn("n_chars", n_chars)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row per group (smallest id, nulls last)."""
    return simhash.drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of the words.

    A document sampled twice yields two identical rows. Duplicate rows are sampled equally often.
    """
    return mixing.mix_sources(docs, **recipe.MIX_CONFIG)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row regardless of id. ``copy`` distinguishes the pieces of duplicate documents."""
    return recipe.packing_manifest(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing manifest.

    Each stage writes a Parquet table named after it to ``output_dir``, which the next stage reads.
    The manifest refers to the texts in the ``source_mixing`` table.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    resolved_dir = resolve_output_folder(spark, output_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), resolved_dir, name)
    return docs


def main() -> None:
    """Run the pipeline on a data directory and save each stage's output table."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    with build_session() as spark:
        try:
            run(spark, args.data_dir, args.output)
        finally:
            remove_working_folders(spark)


if __name__ == "__main__":
    main()
