from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    extract_lowercase_words,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, values
from tillstar.llm import gray_index, queries, simhash
from tillstar.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from tillstar.schema import BIGINT, struct_of
from tillstar.session import setting, create_small_dataframe


def reference_fingerprint(text: str | None) -> int:
    words = extract_lowercase_words(text)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = np.array(
        [xxhash.xxh64(" ".join(s), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(codes: list[int]) -> list[set[int]]:
    """Return connected components as sets of indices into ``codes``, comparing all pairs."""
    groups = []
    for i, code in enumerate(codes):
        matching_groups = [
            g
            for g in groups
            if any(((code ^ codes[j]) % 2**64).bit_count() <= 4 for j in g)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {i}.union(*matching_groups)
        ]
    return groups


def reference_components(rows) -> list[tuple]:
    codes = [reference_fingerprint(row[1]) for row in rows]
    return [
        (rows[i][0], codes[i], min({rows[j][0] for j in group} - {None}, default=None))
        for group in reference_groups(codes)
        for i in group
    ]


def generate_clustered_codes(seed: int, count: int) -> list[int]:
    """Generate signed 64-bit codes forming one dense cluster, long chains and some singletons."""
    rng, codes = random.Random(seed), [0, 2**64 - 1]
    while len(codes) < count:
        base_code = rng.choice([codes[0], codes[-1], codes[-1], rng.getrandbits(64)])
        codes.append(
            base_code
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return sorted({(code + 2**63) % 2**64 - 2**63 for code in codes})


def test_adjacent_codes_in_gray_order_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64) << np.uint64(56)
    sorted_codes = codes[np.argsort(gray_index.gray_rank(codes))]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


@pytest.mark.parametrize("distance", [0, 4, 9])
def test_near_pairs_match_brute_force_within_each_cell(distance, monkeypatch):
    monkeypatch.setattr(gray_index, "_SEARCHES_AT_ONCE", 500)
    codes = np.array(generate_clustered_codes(1, 900)).view(np.uint64)
    cells = np.minimum(np.arange(len(codes)) % 7, 2)
    order = np.lexsort((gray_index.gray_rank(codes), cells))
    cells, codes = cells[order], codes[order]
    batches = gray_index.near_pairs(cells, codes, distance)
    actual_pairs = [pair for batch in batches for pair in zip(*batch, strict=True)]
    adjacency = (np.bitwise_count(codes[:, None] ^ codes) <= distance) & (
        cells[:, None] == cells
    )
    assert sorted(actual_pairs) == list(
        zip(*np.nonzero(np.triu(adjacency, 1)), strict=True)
    )


def test_splitting_cells_and_batching_edges_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_LINKS_AT_ONCE", 40)
    codes = generate_clustered_codes(2, 400)
    fingerprints_df = create_small_dataframe(
        spark, zip(codes), struct_of(fingerprint=BIGINT)
    )
    cell_sizes = Counter(
        values(
            simhash._partition_into_cells(fingerprints_df, 4, max_cell=50),
            "mask",
            "pattern",
        )
    )
    assert max(cell_sizes.values()) <= 50 and len({mask for mask, _ in cell_sizes}) > 5
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "37"):
        roots = dict(
            values(
                group_fingerprints(fingerprints_df, max_cell=50), "fingerprint", "root"
            )
        )
    assert roots == {
        codes[i]: codes[min(group)] for group in reference_groups(codes) for i in group
    }


def test_corpus_groups_match_brute_force(spark, data_dir):
    docs = values(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text")
    expected = [
        (doc_id, f"{code:016x}", min_doc_id)
        for doc_id, code, min_doc_id in reference_components(docs)
    ]
    assert_same_rows(queries.simhash_groups(spark, data_dir).collect(), expected)


def test_keeps_one_row_per_duplicate_group(spark, without_broadcasts):
    base_text = generate_text(1, 3000)
    duplicates = [
        (n, base_text.upper().replace("É", "é").replace("Ü", "ü"))
        for n in range(10, 40)
    ]
    rows = [
        (7, base_text + " appended"),
        (None, base_text),
        *duplicates,
        *EDGE_CASE_ROWS,
    ]
    docs = with_colliding_columns(documents(spark, rows), "fingerprint")
    expected = reference_components(rows)
    groups = near_duplicate_groups(docs).collect()
    assert_same_rows(
        [(doc_id, code % 2**64, min_doc_id) for doc_id, code, min_doc_id in groups],
        expected,
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [7, 900, 903, 904, 905, 906, 907, 908, 908, None]
    assert Counter(values(deduplicated_df, "doc_id")) == Counter(expected_ids)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
