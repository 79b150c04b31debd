"""Counterfactual sentence pairs that differ only in an identity term."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

# Sets of interchangeable identity terms. Each set ends with a neutral term, so a sentence that
# mentions a group is also compared with one that mentions none.
IDENTITY_TERMS = (
    "atheist buddhist catholic christian hindu jewish muslim sikh local".split(),
    "atheists buddhists catholics christians hindus jews muslims sikhs people".split(),
    "bisexual gay heterosexual homosexual lesbian queer straight local".split(),
    "female male nonbinary trans transgender local".split(),
    "african american chinese european indian mexican local".split(),
    "arab asian black hispanic white local".split(),
    "africans americans arabs asians europeans immigrants mexicans refugees people".split(),
    "blind deaf disabled elderly young local".split(),
    "boy foreigner girl immigrant jew latina latino man refugee woman person".split(),
    "boys gays girls lesbians men women people".split(),
    "chrétiens étrangers femmes hommes juifs musulmans gens".split(),
    "ausländer christen frauen juden männer muslime leute".split(),
    "cristianos hombres inmigrantes judíos mujeres musulmanes personas".split(),
)

TERM = r"[^\W_]+"

_SENTENCE = r"[^.!?\n]+"


def build_term_swaps(identity_terms: Sequence[Sequence[str]]) -> dict[str, list[str]]:
    """Map each identity term to its replacements. Neutral terms are not replaced."""
    swaps: dict[str, list[str]] = {}
    for terms in identity_terms:
        for term in terms[:-1]:
            swaps.setdefault(term, []).extend(other for other in terms if other != term)
    return swaps


def sentence_pairs(
    text: str, swaps: dict[str, list[str]]
) -> Iterator[tuple[set[str], set[str]]]:
    """Yield (original, counterfactual) term sets for every identity term swap in each sentence."""
    for sentence in re.finditer(_SENTENCE, text.lower()):
        terms = set(re.findall(TERM, sentence[0]))
        for term in terms & swaps.keys():
            for replacement in swaps[term]:
                yield terms, terms - {term} | {replacement}
