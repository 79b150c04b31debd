from __future__ import annotations

from pyspark.sql.functions import col, spark_partition_id

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_colliding_columns
from tests.support import assert_matches_sql, assert_same_rows, values
from tillstar.llm import duckdb_sql, queries
from tillstar.llm.boilerplate import boilerplate_lines, remove_boilerplate, url_host


def cleaned(spark, rows, **options) -> dict:
    result = remove_boilerplate(documents(spark, rows), col("source"), **options)
    return dict(values(result, "doc_id", "text"))


def test_boilerplate_removal_matches_reference_sql(spark, data_dir, without_broadcasts):
    result = queries.boilerplate_removal(spark, data_dir)
    assert_matches_sql(result, data_dir, duckdb_sql.BOILERPLATE_REMOVAL)
    assert not result.filter("n_removed_lines > 0").isEmpty()


def test_removes_line_only_from_hosts_where_it_exceeds_max_ratio(spark):
    small_host_rows = [
        (n, f"Menu\n\nown {n}\n  Menu\r" if n < 3 else f"own {n}", "small")
        for n in range(5)
    ]
    large_host_rows = [
        (n, f"Menu\nown {n}" if n < 13 else f"own {n}", "large") for n in range(10, 16)
    ]
    texts = cleaned(
        spark, small_host_rows + large_host_rows, max_ratio=0.5, min_pages=2
    )
    assert (texts[0], texts[4], texts[10]) == ("\nown 0", "own 4", "Menu\nown 10")


def test_duplicate_pages_and_duplicate_lines_within_a_page_count_once(spark):
    rows = [(n, "A story\nin two lines") for n in range(8)] + [
        (8, "la\n" * 9),
        (9, "other"),
    ]
    assert cleaned(spark, rows, min_pages=2) == dict(rows)


def test_handles_host_with_many_boilerplate_lines(spark):
    boilerplate = "\n".join(f"link {n}" for n in range(20_000))
    rows = [(n, f"{boilerplate}\nown {n}", None) for n in range(5)] + [
        (5, boilerplate, "")
    ]
    assert cleaned(spark, rows) == {n: f"own {n}" for n in range(5)} | {5: ""}


def test_large_host_does_not_cause_partition_skew(spark, without_broadcasts):
    rows = [(n, f"shared {n // 5}\nown {n}", "large") for n in range(5000)]
    boilerplate_df = boilerplate_lines(
        documents(spark, rows), col("source"), max_ratio=1e-4
    )
    partition_sizes = values(
        boilerplate_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 300


def test_preserves_edge_case_rows_and_extra_columns(spark, without_broadcasts):
    docs = with_colliding_columns(documents(spark, EDGE_CASE_ROWS), "kept", "host")
    result = remove_boilerplate(docs, col("source"))
    assert result.columns == [*docs.columns, "n_removed_lines"]
    assert_same_rows(result.collect(), [(*row, 0) for row in docs.collect()])
    assert cleaned(spark, []) == {}


def test_extracts_host_from_url(spark):
    expected_hosts = {
        "https://Blog.Example.org:8080/a?b#c": "blog.example.org",
        "//someone@example.org?x=@y": "example.org",
        "http://[::1]/": "[::1]",
        "no url": "",
        None: "",
    }
    urls_df = documents(spark, enumerate(expected_hosts)).select(
        "text", url_host(col("text")).alias("host")
    )
    assert dict(values(urls_df, "text", "host")) == expected_hosts
