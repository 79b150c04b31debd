"""Line deduplication by site-relative frequency.

A line is boilerplate if it appears on too large a fraction of a site's pages. Only line hashes are
shuffled for counting. Regardless of page count, a site has fewer boilerplate lines than
``1 / max_ratio`` times its average lines per page, so they fit in one row joined to its pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_size,
    btrim,
    call_function,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    lit,
    log2,
    lower,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tillstar.functions.columns import prevent_inlining, named
from tillstar.llm.frames import join_lookup, unique_column_name
from tillstar.llm.text import WHITE_SPACE, has_word, let, lines, null_to_empty
from tillstar.operators.joins import lookup_join
from tillstar.storage import materialize

MAX_RATIO = 0.02
MIN_PAGES = 5

_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"


def url_host(url: Column) -> Column:
    """Extract a URL's lowercase host without user info or port, or an empty string if absent."""
    return lower(regexp_extract(trim(null_to_empty(url)), _HOST, 1))


def boilerplate_lines(
    docs: DataFrame,
    host: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    text: str = "text",
) -> DataFrame:
    """Find lines that appear on more than ``max_ratio`` of a host's pages.

    Returns ``host, line_hash, pages, host_pages``. Lines are trimmed before comparison, and blank
    lines are never boilerplate. A line must also appear on at least ``min_pages`` pages, otherwise
    a small site would lose all its text. Pages of a host with the same set of lines count once, so
    a heavily duplicated page is not mistaken for boilerplate. Null and empty hosts are one site.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must lie above 0 and not above 1.")
    hashes = transform(F.filter(lines(named(text)), has_word), _line_hash)
    hashes = sort_array(array_distinct(hashes))
    pages = materialize(
        docs.select(
            _normalize_host(host).alias("host"), hashes.alias("hashes")
        ).distinct()
    )
    host_totals = materialize(pages.groupBy("host").agg(count("*").alias("host_pages")))
    frequent_lines = (
        pages.select("host", explode("hashes").alias("line_hash"))
        .groupBy("host", "line_hash")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    line_stats = lookup_join(
        frequent_lines, host_totals, ["host"], ["line_hash"], keys_like=pages
    )
    return line_stats.filter(col("pages") / col("host_pages") > max_ratio)


def remove_boilerplate(
    docs: DataFrame,
    host: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    doc_id: str = "doc_id",
    text: str = "text",
    count_as: str | None = "n_removed_lines",
) -> DataFrame:
    """Remove :func:`boilerplate_lines` from each text and store the removed count in ``count_as``.

    All rows are returned, including duplicates, with their remaining lines unchanged and in order.
    Null text stays null, and text containing only boilerplate becomes empty. A line exactly at
    ``max_ratio`` is kept. IDs are only used to salt large sites, so they may be null or duplicated.
    Other columns pass through, and empty input produces empty output.
    """
    boilerplate_col = unique_column_name(docs, "banned")
    filtered_col = unique_column_name(docs, "kept")
    hashes_by_host = (
        boilerplate_lines(docs, host, max_ratio, min_pages, text)
        .groupBy(col("host").alias("key"))
        .agg(sort_array(collect_list("line_hash")).alias(boilerplate_col))
    )
    joined = join_lookup(
        docs,
        _normalize_host(host),
        materialize(hashes_by_host),
        spread_by=named(doc_id),
    )
    page_text = named(text)

    def filter_lines(all_lines: Column) -> Column:
        clean_lines = F.filter(
            all_lines,
            lambda line: ~_sorted_array_contains(
                col(boilerplate_col), _line_hash(line)
            ),
        )
        return struct(
            clean_lines.alias("lines"), size(all_lines).cast("long").alias("before")
        )

    remaining_lines = col(filtered_col)["lines"]
    updates = {text: when(page_text.isNotNull(), array_join(remaining_lines, "\n"))}
    if count_as:
        updates[count_as] = col(filtered_col)["before"] - size(remaining_lines)
    filtered = joined.withColumn(
        filtered_col, prevent_inlining(let(lines(page_text), filter_lines))
    )
    return filtered.withColumns(updates).drop(boilerplate_col, filtered_col)


def _normalize_host(host: Column) -> Column:
    return null_to_empty(host.cast("string"))


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(WHITE_SPACE)))


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Check for ``value`` in a sorted array using binary search. The array may be null."""
    exponents = sequence(floor(log2(array_size(sorted_array))).cast("int"), lit(0))

    def search(target: Column) -> Column:
        def advance(index: Column, exponent: Column) -> Column:
            next_index = index + call_function("shiftleft", lit(1), exponent)
            return when(get(sorted_array, next_index) <= target, next_index).otherwise(
                index
            )

        return get(sorted_array, aggregate(exponents, lit(0), advance)).eqNullSafe(
            target
        )

    return let(value, search)
