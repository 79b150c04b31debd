from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    with_colliding_columns,
    extract_words,
)
from tests.support import assert_same_rows, executed_plan, values
from tillstar.llm import mixing, queries
from tillstar.llm.mixing import mix_sources, plan_mix


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_copies: int
) -> dict:
    targets, remaining, pending = {}, budget * sum(sizes.values()), set(sizes)
    while pending:
        share = remaining / sum(weights[source] for source in pending)
        capped = {
            source
            for source in pending
            if share * weights[source] > max_copies * sizes[source]
        }
        targets |= {
            source: min(share * weights[source], max_copies * sizes[source])
            for source in pending
        }
        remaining, pending = remaining - sum(targets[source] for source in capped), (
            pending - capped if capped else ()
        )
    return targets


def assert_plan_meets_targets(plan) -> None:
    rows = plan.collect()
    sources = sorted(
        {row.source for row in rows}, key=lambda source: (source is None, source)
    )
    rows_by_source = {
        source: [row for row in rows if row.source == source] for source in sources
    }
    sizes = {
        source: sum(row.size for row in rows_by_source[source]) for source in sources
    }
    targets = reference_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, 1.5, 2
    )
    for source, source_rows in rows_by_source.items():
        size_by_doc_id = Counter()
        for row in source_rows:
            size_by_doc_id[row.doc_id] += row.size
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert abs(row.copies - (row.size and targets[source] / sizes[source])) < 1
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(size_by_doc_id.values()) / 2 + 1e-6
        )


def test_every_source_meets_its_target(spark, data_dir):
    plan = queries.source_mix(spark, data_dir)
    assert_plan_meets_targets(plan)
    assert "Python" not in executed_plan(plan)


def test_deep_tree_on_skewed_source_is_exact_and_deterministic(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 6)
    rng = random.Random(2)
    rows = [(n, "w " * rng.randint(0, 30), rng.choice("bbbbacZ")) for n in range(600)]
    plans = [
        plan_mix(documents(spark, rows, n_partitions), (5, 2, 1), 1.5)
        for n_partitions in (1, 5)
    ]
    assert_plan_meets_targets(plans[0])
    assert_same_rows(*(plan.collect() for plan in plans))


def test_sampling_rate_is_independent_of_document_length(spark):
    rows = [(n, "w " * (1, 7, 40)[n % 3]) for n in range(9000)]
    plan = plan_mix(documents(spark, rows), {"a": 1}, budget=0.3)
    sampling_rates = values(
        plan.groupBy("size").agg(avg("copies").alias("share")), "share"
    )
    assert sampling_rates == pytest.approx([0.3] * 3, abs=0.03)


def test_edge_case_rows_are_mixed_as_planned(spark, without_broadcasts):
    docs = with_colliding_columns(documents(spark, EDGE_CASE_ROWS), "copies")
    plan = plan_mix(docs, (5, 2, 1), 1.5)
    mixed_df = mix_sources(docs, (5, 2, 1), 1.5)
    assert_plan_meets_targets(plan)
    plan_rows = plan.collect()
    expected_sizes = [
        (doc_id, source, len(extract_words(text)))
        for doc_id, text, source in EDGE_CASE_ROWS
    ]
    assert_same_rows([row[:3] for row in plan_rows], expected_sizes)
    assert mixed_df.columns == docs.columns
    expected = [(row.doc_id, "mine") for row in plan_rows for _ in range(row.copies)]
    assert_same_rows(values(mixed_df, "doc_id", "copies"), expected)


def test_source_without_weight_is_excluded_even_if_budget_is_not_met(spark):
    docs = documents(spark, [(1, "x y", "a"), (2, "x y z w", "b"), (3, "x", None)])
    assert sorted(values(mix_sources(docs, {"a": 1, None: 3}, budget=5), "doc_id")) == [
        1,
        1,
        3,
        3,
    ]


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(documents(spark, []), (1,)).isEmpty()
    with pytest.raises(ValueError, match="weight"):
        plan_mix(documents(spark, []), (-1,))
