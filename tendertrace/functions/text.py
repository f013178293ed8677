"""Normalize and compare names, addresses and subjects, ignoring case, accents and punctuation."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclusive upper bound on code points that lowercase and decompose to an ASCII letter.
_FOLDING_CODE_POINT_LIMIT = 0x2200


@cache
def _build_folding_table() -> tuple[str, str]:
    """Build the ``translate`` arguments for case and accent folding, since Spark has no Unicode normalizer."""
    replacements = {}
    for character in map(chr, range(_FOLDING_CODE_POINT_LIMIT)):
        base = unicodedata.normalize("NFD", character.lower())[0]
        if "a" <= base <= "z" and base != character:
            replacements[character] = base
    return "".join(replacements), "".join(replacements.values())


def words(text: str) -> Column:
    """Lowercase, strip accents and extract ``[a-z0-9]+`` tokens. Null input returns null."""
    unaccented = F.regexp_replace(
        F.translate(text, *_build_folding_table()), r"\p{M}", ""
    )
    return F.regexp_extract_all(unaccented, F.lit("[a-z0-9]+"), 0)


def normalize_text(text: str) -> Column:
    """Join the normalized words with single spaces, preserving their order."""
    return F.array_join(words(text), " ")


def word_set(text: str) -> Column:
    """Return the distinct words, sorted so that equal sets produce equal arrays."""
    return F.sort_array(F.array_distinct(words(text)))


def jaccard(left: str, right: str) -> Column:
    """Return the Jaccard similarity of two word sets, or null if both are empty."""
    intersection_size = f"size(array_intersect({left}, {right}))"
    return F.expr(
        f"try_divide({intersection_size}, size({left}) + size({right}) - {intersection_size})"
    )
