"""Mix sources to target weights by pivotal dependent rounding, using only built-in functions.

A source's target gives each of its documents the same expected number of copies, such as 1.4.
Rounding these independently would add sampling error to the total. The pivotal method (Deville and
Tillé, 1998; weighted as in Srinivasan, 2001) pairs two fractional counts and randomly
transfers mass, measured in words, until one is an integer. This preserves both expectations and
their sum. The residual is then paired with the next document. Documents are processed in small
groups whose residuals move up a reduction tree, so no task needs more than one group at a time.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillstar.functions.columns import named
from tillstar.llm.frames import join_lookup, null_safe_key, unique_column_name
from tillstar.llm.text import let, words
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordering import with_running_totals
from tillstar.storage import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Number of fractional counts combined at each node of the reduction tree.
FAN_IN = 64


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, copies`` per row. Sizes are in words.

    ``weights`` is either a mapping from source to weight (default 0) or a sequence assigned
    round-robin to the sources in code-point order, nulls last. The sources share ``budget`` times
    the total word count. Each target is capped at ``max_copies`` times its source's size, and the
    excess is redistributed to the other sources by weight. A source's sampled word count differs
    from its target by at most half of one of its documents, because the final residual is rounded
    to the nearest integer. The result depends only on the rows and ``seed``.

    Null is a valid source and ID. Rows with the same ID and source count as one document and get
    the same number of copies. Documents without words get no copies, long documents are never
    split, and empty input produces empty output. Other columns are ignored.
    """
    doc_sizes = materialize(_document_sizes(docs, doc_id, text, source))
    copy_counts = _compute_copy_counts(doc_sizes, weights, budget, max_copies, seed)
    return join_lookup(
        doc_sizes, null_safe_key(col("doc_id"), col("source")), copy_counts
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Build the mixed corpus by repeating each row, unchanged, according to :func:`plan_mix`."""
    doc_sizes = materialize(_document_sizes(docs, doc_id, text, source))
    copies_col = unique_column_name(docs, "copies")
    copy_counts = _compute_copy_counts(doc_sizes, weights, budget, max_copies, seed)
    key = null_safe_key(named(doc_id), named(source))
    joined = join_lookup(
        docs, key, copy_counts.select("key", col("copies").alias(copies_col))
    )
    return joined.withColumn(
        copies_col, explode(array_repeat(lit(0), copies_col))
    ).drop(copies_col)


def _document_sizes(docs: DataFrame, doc_id: str, text: str, source: str) -> DataFrame:
    size = F.size(words(named(text))).cast("long")
    return docs.select(named(doc_id), named(source), size).toDF(
        "doc_id", "source", "size"
    )


def _compute_copy_counts(
    rows: DataFrame, weights: Weights, budget: float, max_copies: int, seed: int
) -> DataFrame:
    """Return ``key, source_size, target, copies`` for each distinct ID and source."""
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "The budget must not be negative, and max_copies must be at least 1."
        )
    aggregates = F.sum("size").alias("source_size"), count("*").alias("n")
    sources = materialize(
        _with_weights(rows.groupBy("source").agg(*aggregates), weights)
    )
    total_words, max_source_rows = sources.agg(F.sum("source_size"), F.max("n")).first()
    targets = sources.select(
        null_safe_key(col("source")),
        "source_size",
        _target_size(sources, budget * (total_words or 0), max_copies).alias("target"),
        ceil(col("n") / FAN_IN).alias("leaves"),
    )
    docs = rows.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    docs = lookup_join(
        docs.withColumn("key", null_safe_key(col("source"))),
        targets,
        ["key"],
        ["doc_id"],
    )
    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    key = null_safe_key(col("doc_id"), col("source"))
    docs = materialize(
        docs.withColumns({"key": key, "rate": rate}).drop("doc_id", "source")
    )
    fractions = docs.select(
        "key",
        "size",
        (col("size") * (col("rate") - floor("rate"))).alias("mass"),
        pmod(xxhash64(lit(seed), "key"), col("leaves")).alias("node"),
    ).filter(col("mass") > 0)
    extra_copies = _pivotal_sample(fractions, max_source_rows or 0, seed).withColumn(
        "extra", lit(1)
    )
    copies = (floor("rate") + zeroifnull("extra")).cast("int")
    return docs.join(extra_copies, "key", "left").select(
        "key", "source_size", "target", copies.alias("copies")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError(
            "Give at least one weight; weights must be finite and not negative."
        )
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    with_ones = sources.withColumn("one", lit(1))
    ranked = with_running_totals(with_ones, asc_nulls_last("source"), ["one"])
    weight_index = ((col("running_one") - 1) % len(values)).cast("int")
    return ranked.select(*sources.columns, lit(values)[weight_index].alias("weight"))


def _target_size(sources: DataFrame, word_budget: float, max_copies: int) -> Column:
    """Compute target sizes by water-filling, redistributing capped sources' excess by weight."""
    weight = col("weight")
    max_size = (max_copies * col("source_size")).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = max_size <= words_per_weight * weight
        sums = F.sum(when(is_capped, max_size)), F.sum(when(~is_capped, weight))
        capped_words, uncapped_weight = sources.agg(*map(zeroifnull, sums)).first()
        next_words_per_weight = (
            (word_budget - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return least(max_size, words_per_weight * weight)
        words_per_weight = next_words_per_weight


def _pivotal_sample(fractions: DataFrame, max_source_rows: int, seed: int) -> DataFrame:
    """Return the keys whose ``mass`` is rounded up to their ``size`` rather than down to zero."""
    height = 1
    while FAN_IN**height < max_source_rows:
        height += 1
    selected_dfs = []
    for level in range(height):
        uniform_draw = (
            shiftrightunsigned(xxhash64(lit(seed), lit(level), "key"), 11) / 2.0**53
        )
        members = collect_list(
            struct("size", "key", "mass", uniform_draw.alias("coin"))
        )
        # Pair long documents first so the residual tends to be a short document.
        nodes = fractions.groupBy(col("key.part1").alias("source"), "node").agg(
            sort_array(members, asc=False).alias("members")
        )
        reduced = nodes.select(
            "node", _reduce_pivotal_group(col("members")).alias("outcome")
        )
        selected_dfs.append(reduced.select(explode("outcome.filled").alias("key")))
        parent = floor(col("node") / FAN_IN).alias("node")
        fractions = reduced.select("outcome.left.*", parent).drop("coin")
    selected_dfs.append(fractions.filter(2 * col("mass") >= col("size")).select("key"))
    return reduce(DataFrame.unionByName, selected_dfs)


def _reduce_pivotal_group(members: Column) -> Column:
    """Reduce members pairwise to the rounded-up keys (``filled``) and one residual (``left``)."""
    empty_keys = F.slice(members["key"], 1, 0)
    initial_state = struct(get(members, 0).alias("left"), empty_keys.alias("filled"))
    return aggregate(F.slice(members, 2, F.size(members)), initial_state, _pivotal_step)


def _pivotal_step(state: Column, newcomer: Column) -> Column:
    """Randomly assign two members' combined mass to one of them, up to its size.

    The selection probability preserves each member's expected mass.
    """
    residual = state["left"]
    mass = residual["mass"] + newcomer["mass"]
    min_mass = greatest(mass - newcomer["size"], lit(0.0))
    max_mass = least(mass, residual["size"])
    residual_receives = (
        newcomer["coin"] * (max_mass - min_mass) < residual["mass"] - min_mass
    )

    def transfer_mass(pair: Column) -> Column:
        receiver, donor = pair[0], pair[1]
        overflow_state = struct(
            donor.withField("mass", mass - receiver["size"]).alias("left"),
            concat(state["filled"], array(receiver["key"])).alias("filled"),
        )
        merged_state = struct(
            receiver.withField("mass", mass).alias("left"),
            state["filled"].alias("filled"),
        )
        return when(mass >= receiver["size"], overflow_state).otherwise(merged_state)

    pair = when(residual_receives, array(residual, newcomer)).otherwise(
        array(newcomer, residual)
    )
    return let(pair, transfer_mass)
