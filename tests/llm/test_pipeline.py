from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows
from tillstar.storage import materialize


def make_corpus(spark, rows):
    return with_colliding_columns(
        documents(spark, rows).withColumn("n_chars", length("text").cast("long")),
        "kept",
        "copy",
    )


def test_pipeline_applies_each_stage_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = {n: generate_text(n, 2000 if n == 0 else 90) for n in range(30)}
    rows = [
        (n, f"Home and contact\n{text}", "abc"[n % 3])
        for n, text in clean_texts.items()
    ]
    rows += [
        (50, "too short"),
        (51, clean_texts[1]),
        (52, clean_texts[0] + " appended"),
        (53, None),
    ]
    make_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, str(tmp_path)))
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    filtered, cleaned, deduplicated, mixed, packed = (
        result.collect() for result in results
    )
    assert sorted(row.doc_id for row in filtered) == [*clean_texts, 51, 52]
    assert len(cleaned) == len(filtered) and all(
        row.n_chars == len(row.text) for row in cleaned
    )
    assert_same_rows([row[:2] for row in deduplicated], clean_texts.items())
    source_counts = Counter(row.source for row in mixed)
    assert (source_counts["b"], source_counts["c"]) == (19, 10) and 10 <= source_counts[
        "a"
    ] <= 20
    first_piece_counts = Counter(row.doc_id for row in packed if row.piece == 0)
    assert first_piece_counts == Counter(row.doc_id for row in mixed)
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)).collect(), packed)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, name, stage):
    id_counts = Counter(
        row.doc_id
        for row in stage(spark, make_corpus(spark, EDGE_CASE_ROWS), "").collect()
    )
    assert id_counts[905] >= 1
    assert id_counts[900] == (name in ("near_dedup", "sequence_packing"))
    assert id_counts[907] == {"near_dedup": 1, "source_mixing": 4}.get(name, 2)
    assert stage(spark, make_corpus(spark, []), "").isEmpty()
