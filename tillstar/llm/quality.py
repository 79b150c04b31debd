"""Threshold-based text quality rules, compiled into a single projection of built-in functions.

Requires no shuffle and no Python on executors. A text of n words takes O(n log n) time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillstar.functions.columns import any_of, prevent_inlining, named
from tillstar.llm.frames import unique_column_name
from tillstar.llm.text import WHITE_SPACE, has_word, let, lines, null_to_empty, words


class Rule(NamedTuple):
    """The inclusive range of accepted values for a quality measure. Either bound is optional."""

    measure: str
    low: float | None = None
    high: float | None = None


BASE_RULES = (
    Rule("n_words", low=50),
    Rule("repeat_word_ratio", high=0.5),
)

RULES = (
    *BASE_RULES,
    Rule("mean_word_length", low=3, high=12),
    Rule("symbol_ratio", high=0.1),
    Rule("stop_word_ratio", low=0.02),
    Rule("dup_line_ratio", high=0.5),
    Rule("bullet_line_ratio", high=0.9),
    Rule("ellipsis_line_ratio", high=0.3),
)

# The most common function words in English, French, German and Spanish.
STOP_WORDS = (
    *"a and are as at be by for from have in is it of on that the this to was with".split(),
    *"au dans de des du en est et la le les par pour que qui sur un une".split(),
    *"als auf das dem den der die ein eine für im ist mit nicht sich und von zu".split(),
    *"al con del el es las los no para por se su una y".split(),
)

_SYMBOL = "[#*$%&|<>]"
_BULLETS = ("-", "*", "•", "‣", "◦")
_ELLIPSES = ("...", "…")
_WINDOW_WORDS = 3
_POSITION_MASK = 2**31 - 1

# Maps each ratio to its (numerator, denominator).
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
_COUNTS = tuple(
    dict.fromkeys(count for ratio in _RATIOS.values() for count in reversed(ratio))
)

MEASURES = (*_COUNTS, *_RATIOS)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text: str = "text",
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the :data:`MEASURES` columns, ``failed_rules`` (as measure names) and a ``kept`` flag.

    Each row is evaluated independently on its full text, so duplicates are preserved and empty
    input returns no rows. All measures are 0 for null or blank text. Only lines containing a word
    are counted. Rule bounds are inclusive. Existing columns with the same names as the added ones
    are replaced.
    """
    temp_col = unique_column_name(docs, "report")
    assessed = docs.withColumn(
        temp_col, prevent_inlining(_compile_rules(named(text), rules, stop_words))
    )
    fields = {
        field: col(temp_col)[field] for field in (*MEASURES, "failed_rules", "kept")
    }
    return assessed.withColumns(fields).drop(temp_col)


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text: str = "text",
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that :func:`assess_quality` marks as ``kept``, without adding columns."""
    return docs.filter(_compile_rules(named(text), rules, stop_words)["kept"])


def _compile_rules(
    text: Column, rules: Sequence[Rule], stop_words: Sequence[str]
) -> Column:
    """Compile the rules into one expression."""
    if unknown := [rule.measure for rule in rules if rule.measure not in MEASURES]:
        raise ValueError(f"Unknown measures {unknown}; choose from {list(MEASURES)}.")

    def evaluate(counts: Column) -> Column:
        measures = {name: counts[name] for name in _COUNTS} | {
            name: zeroifnull(try_divide(counts[numerator], counts[denominator]))
            for name, (numerator, denominator) in _RATIOS.items()
        }
        checks = [
            (rule.measure, _violates_rule(measures[rule.measure], rule))
            for rule in rules
        ]
        failed = array(*(when(is_violated, name) for name, is_violated in checks))
        return struct(
            *(value.alias(name) for name, value in measures.items()),
            array_compact(failed.cast("array<string>")).alias("failed_rules"),
            (~any_of(is_violated for _, is_violated in checks)).alias("kept"),
        )

    parsed = struct(
        words(text).alias("words"), F.filter(lines(text), has_word).alias("lines")
    )
    return let(
        let(parsed, lambda x: _counts(text, x["words"], x["lines"], stop_words)),
        evaluate,
    )


def _violates_rule(value: Column, rule: Rule) -> Column:
    return coalesce((value < lit(rule.low)) | (value > lit(rule.high)), lit(False))


def _counts(
    text: Column, word_list: Column, line_list: Column, stop_words: Sequence[str]
) -> Column:
    def is_bullet(line: Column) -> Column:
        return substring(btrim(line, lit(WHITE_SPACE)), 1, 1).isin(*_BULLETS)

    def ends_with_ellipsis(line: Column) -> Column:
        return any_of(
            btrim(line, lit(WHITE_SPACE)).endswith(suffix) for suffix in _ELLIPSES
        )

    variants = sorted(
        {form for word in stop_words for form in (word, word.title(), word.upper())}
    )
    counts = {
        "n_words": size(word_list),
        "word_chars": length(concat_ws("", word_list)),
        "n_symbols": regexp_count(null_to_empty(text), lit(_SYMBOL)),
        "n_stop_words": size(F.filter(word_list, lambda word: word.isin(variants))),
        "n_repeat_words": _count_words_in_repeated_windows(word_list),
        "n_lines": size(line_list),
        "n_dup_lines": size(line_list) - size(array_distinct(line_list)),
        "n_bullet_lines": size(F.filter(line_list, is_bullet)),
        "n_ellipsis_lines": size(F.filter(line_list, ends_with_ellipsis)),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_words_in_repeated_windows(word_list: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Sorting integers is much cheaper than sorting strings, so n-grams are first sorted by a hash
    bit-packed with their position. Only those that share a hash are then compared word by word.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [get(word_list, pos + offset) for offset in range(_WINDOW_WORDS)]

    def encode(_: Column, pos: Column) -> Column:
        return xxhash64(*get_ngram(pos)).bitwiseAND(~_POSITION_MASK) + pos

    def decode(encoded: Column) -> Column:
        pos = encoded.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(pos)).alias("words"), pos.alias("place")
        )

    def get_word_positions(entry: Column) -> Column:
        return array(*(entry["place"] + offset for offset in range(_WINDOW_WORDS)))

    # N-grams truncated by the end of the text each have a unique length, so they never match.
    candidates = _entries_with_duplicate_keys(
        transform(word_list, encode), lambda n: n.bitwiseAND(~_POSITION_MASK)
    )
    repeated = _entries_with_duplicate_keys(
        transform(candidates, decode), lambda entry: entry["words"]
    )
    return size(array_distinct(flatten(transform(repeated, get_word_positions))))


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by their key first."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(get(sorted_entries, i - 1)))
            | (key(entry) == key(get(sorted_entries, i + 1))),
        )

    return let(sort_array(entries), filter_adjacent_duplicates)
