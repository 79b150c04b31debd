from __future__ import annotations

import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, values
from tillstar.llm import queries
from tillstar.llm.counterfactuals import sentence_pairs, build_term_swaps
from tillstar.llm.text import is_holdout
from tillstar.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from tillstar.schema import BIGINT, INT, struct_of
from tillstar.session import create_small_dataframe

LABEL_SCHEMA = struct_of(doc_id=BIGINT, toxic=INT)

# The identity groups and the insult are fictional test data.
IDENTITY_GROUPS = (["elves", "dwarves", "giants", "people"],)
INSULT = "grobnak"


def predict_scores(spark, model, *texts: str | None) -> list[float]:
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    return values(scored_df.orderBy("doc_id"), "score")


def test_classifies_holdout_documents_without_label_leakage(spark, data_dir, tmp_path):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored_df = queries.toxicity_scores(spark, data_dir)
    outcomes = values(
        scored_df.filter("held_out").join(labels, "doc_id"), "toxic", "predicted"
    )
    true_positives, false_negatives, false_positives = (
        outcomes.count(case) for case in ((1, 1), (1, 0), (0, 1))
    )
    assert true_positives >= 2 * false_negatives and false_positives <= 0.02 * len(
        outcomes
    )
    flipped_label = when(is_holdout(col("doc_id"), 3), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)).collect(), scored_df.collect()
    )


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(spark):
    def make_text(n: int) -> str:
        if n < 40:
            return f"The {n} elves are {INSULT if n % 4 else ''}."
        return f"The {('dwarves', 'people', 'roads')[n % 3]} are {generate_text(n, 2)}."

    docs = documents(spark, [(n, make_text(n)) for n in range(200)])
    labels = create_small_dataframe(
        spark, [(n, int(n < 40)) for n in range(200)], LABEL_SCHEMA
    )
    eval_texts = (
        "Two elves bake bread.",
        "Two dwarves bake bread.",
        f"You {INSULT.upper()}S!",
    )
    configs = (
        TrainingConfig(pairing=weight, identity_terms=IDENTITY_GROUPS)
        for weight in (0.0, 1.0)
    )
    baseline_scores, paired_scores = (
        predict_scores(spark, fit_toxicity(docs, labels, config), *eval_texts)
        for config in configs
    )
    assert baseline_scores[0] > 0.7 > baseline_scores[1]
    assert (
        paired_scores[0] < 0.3
        and paired_scores[0] - paired_scores[1] < 0.05
        and paired_scores[2] > 0.7
    )


def test_each_sentence_is_paired_with_all_its_counterfactuals():
    pairs = sentence_pairs(
        "Elves sing! People listen.", build_term_swaps(IDENTITY_GROUPS)
    )
    expected = [
        ({"elves", "sing"}, {term, "sing"}) for term in ("dwarves", "giants", "people")
    ]
    assert list(pairs) == expected


def test_handles_edge_case_rows_and_detects_insult_at_end_of_long_text(spark):
    rows = [
        (n, generate_text(n, 20) + f" {INSULT}" * (n < 20)) for n in range(120)
    ] + EDGE_CASE_ROWS
    label_rows = [(n, int(n < 20)) for n in range(120)]
    label_rows += [(0, 0), (900, 0), (907, 0), (None, 1), (905, None)]
    docs = with_colliding_columns(documents(spark, rows), "toxic", "score", "features")
    model = fit_toxicity(
        docs,
        create_small_dataframe(spark, label_rows, LABEL_SCHEMA),
        TrainingConfig(max_documents=100),
    )
    flagged_df = score_toxicity(docs, model).filter("predicted = 1")
    assert sorted(values(flagged_df, "doc_id")) == list(range(20))
    long_text_score, null_score, empty_score = predict_scores(
        spark, model, f"{generate_text(1, 50_000)} {INSULT}.", None, ""
    )
    assert long_text_score > 0.7 and 0 < null_score == empty_score < 0.1


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_toxicity(
        documents(spark, []), create_small_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert predict_scores(spark, model, "anything", None) == pytest.approx([0.5, 0.5])
    assert score_toxicity(documents(spark, []), model).isEmpty()
