"""Find small contracts with near-duplicate subjects using the Jaccard similarity of their word sets."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import (
    broadcast_if_small,
    materialize_with_metric,
    pin,
    pin_as_table,
)
from tendertrace.functions.text import jaccard, word_set
from tendertrace.functions.values import is_under_threshold
from tendertrace.model import THRESHOLD, WINDOW_DAYS, Amount, Graph
from tendertrace.operators.joins import anti_join, among, lookup, union_all
from tendertrace.operators.pairing import (
    find_pairs_in_window,
    close_pairs_across,
    get_signing_period,
    side,
)
from tendertrace.operators.splitting import PAIR_IDS, PARTY_IDS, get_small_contracts

SAME_SUBJECT_THRESHOLD = 0.5
NEAR_DUPLICATE_THRESHOLD = 0.8

# Split a block of candidate contracts when it has more rows than this in one period.
LARGE_BLOCK_THRESHOLD = 96
# Maximum row fan-out allowed for each split after the first.
BLOCK_GROWTH = 6
# Maximum number of words in a blocking key.
BLOCK_WORDS = 4
# Hash buckets for word frequency counts. Collisions only affect word order, and any order finds every pair.
WORD_HASH_BUCKETS = 2**16

_DETAIL_COLUMNS = ("contract_id", *PARTY_IDS, "signed_on")
# Every word of a subject sets one bit in each bitmap.
_BITMAP_COLUMNS = ("bits_a", "bits_b")
_SKETCH_COLUMNS = ("n_words", *_BITMAP_COLUMNS)


def split_same_subject(
    graph: Graph,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS,
    similarity: float = SAME_SUBJECT_THRESHOLD,
) -> DataFrame:
    """Return the split pairs with similar subjects, comparing only within blocks from `_assign_blocks`."""
    small_contracts = pin(
        get_small_contracts(graph, threshold, "subject").filter("subject IS NOT NULL")
    )
    contracts = _tokenize_subjects(
        among(
            small_contracts,
            small_contracts.groupBy(*PARTY_IDS).count().filter("count > 1"),
            PARTY_IDS,
        )
    )
    pairs = find_pairs_in_window(
        _assign_blocks(contracts, PARTY_IDS, similarity, days),
        [*PARTY_IDS, "block"],
        days,
    )
    return _alike(
        _prefilter_by_sketch(pairs, similarity).select(
            *PAIR_IDS, *PARTY_IDS, "gap_days"
        ),
        contracts,
        similarity,
    )


def similar_subject_pairs(
    facts: DataFrame,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS,
    similarity: float = NEAR_DUPLICATE_THRESHOLD,
) -> DataFrame:
    """Pair an agency's small contracts signed within ``days`` that have different suppliers and near-duplicate subjects.

    Contracts are only compared within blocks from `_assign_blocks`, which does not miss any pair.
    """
    contracts = _tokenize_subjects(
        facts.filter(is_under_threshold(threshold))
        .select(*_DETAIL_COLUMNS, "subject")
        .dropna()
        .distinct()
    )
    blocks = _assign_blocks(contracts, ["agency_id"], similarity, days)
    pairs = close_pairs_across(blocks, ["agency_id", "block"], "supplier_id", days)
    return _alike(
        _prefilter_by_sketch(pairs, similarity).select(
            *PAIR_IDS, "agency_id", "gap_days"
        ),
        contracts,
        similarity,
    )


def _tokenize_subjects(subjects: DataFrame) -> DataFrame:
    """Tokenize subjects into ``words``, rarest first, drop empty ones, add `_SKETCH_COLUMNS` and pin the result."""
    contracts = pin_as_table(
        subjects.select(*_DETAIL_COLUMNS, word_set("subject").alias("words"))
    ).filter("size(words) > 0")
    frequency_levels = F.lit(_compute_frequency_levels(contracts))
    words_with_levels = F.transform(
        "words",
        lambda word: F.struct(
            F.substring(frequency_levels, _hash_to_bucket(word) + 1, 1).alias("level"),
            word.alias("word"),
        ),
    )
    bitmaps = (
        F.expr(
            f"aggregate(words, 0L, (bits, word) -> bits | shiftleft(1L, hash({seed}, word) & 63)) AS {name}"
        )
        for seed, name in enumerate(_BITMAP_COLUMNS)
    )
    sorted_words = F.sort_array(words_with_levels)["word"].alias("words")
    return pin_as_table(
        contracts.select(
            *_DETAIL_COLUMNS, F.size("words").alias("n_words"), *bitmaps, sorted_words
        )
    )


def _hash_to_bucket(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(WORD_HASH_BUCKETS))


def _compute_frequency_levels(contracts: DataFrame) -> bytes:
    """Return log-scaled word frequencies, one byte for each of the `WORD_HASH_BUCKETS`."""
    bucket_counts = (
        contracts.select(F.explode("words").alias("word"))
        .groupBy(_hash_to_bucket(F.col("word")))
        .count()
    )
    levels = bytearray(WORD_HASH_BUCKETS)
    for bucket, frequency in bucket_counts.collect():
        levels[bucket] = min(round(6 * math.log2(frequency)), 255)
    return bytes(levels)


def _prefilter_by_sketch(pairs: DataFrame, least: float) -> DataFrame:
    """Drop pairs whose sketches bound their similarity below ``least``. The filter is pushed into the pairing join.

    A bit set in only one of two bitmaps implies a word in only one of the subjects, so there are
    no false negatives (Sandes, Teodoro and Melo, Information Systems 2020).
    """
    hamming_distance = f"greatest({', '.join(f'bit_count({name}_1 ^ {name}_2)' for name in _BITMAP_COLUMNS)})"
    upper_bound = F.expr(
        f"(n_words_1 + n_words_2 - {hamming_distance}) / (n_words_1 + n_words_2 + {hamming_distance})"
    )
    return pairs.filter(upper_bound >= least)


def _alike(candidates: DataFrame, contracts: DataFrame, least: float) -> DataFrame:
    """Deduplicate candidate pairs and keep those with a Jaccard ``similarity`` of ``least`` or more."""
    pairs = candidates.distinct()
    for suffix in (1, 2):
        pairs = lookup(
            pairs,
            side(contracts.select("contract_id", "words"), [], suffix),
            [f"contract_id_{suffix}"],
        )
    scored = pairs.select(
        *candidates.columns, jaccard("words_1", "words_2").alias("similarity")
    )
    return scored.filter(F.col("similarity") >= least)


def _assign_blocks(
    contracts: DataFrame, keys: Sequence[str], similarity: float, days: int
) -> DataFrame:
    """Assign blocking keys so that any two similar contracts share one. ``words`` must be sorted rarest first.

    Contracts with the same key start in one block, which is split only if many are signed close together.
    Splitting uses prefix filtering: similar subjects can differ by only a limited number of words, so their
    first common word lies in a short prefix of each (Chaudhuri, Ganti and Kaushik, ICDE 2006).
    Each prefix word defines a sub-block. Oversized sub-blocks are split again by the second
    common word, then the third, unless their subjects are so long that the fan-out outweighs the gain.
    Each iteration materializes the ids of the oversized blocks, not the exploded rows.
    """
    if not 0 < similarity <= 1:
        raise ValueError(
            f"The similarity must be above 0 and at most 1, not {similarity}."
        )
    max_unmatched = f"n_words - int(ceil({similarity} * n_words))"
    final_blocks = []
    blocks = contracts.selectExpr(
        "*", f"xxhash64({', '.join(keys)}) AS block", "0 AS place"
    )
    for depth in range(1, BLOCK_WORDS + 1):
        block_sizes = blocks.groupBy("block", get_signing_period(days)).agg(
            F.expr("count(*) AS n"),
            F.expr(f"avg({max_unmatched} + {depth} - place) AS growth"),
        )
        oversized = block_sizes.filter(
            f"n > {LARGE_BLOCK_THRESHOLD} AND ({depth} = 1 OR growth <= {BLOCK_GROWTH})"
        )
        oversized, n_oversized = materialize_with_metric(
            pin_as_table, oversized.select("block").distinct()
        )
        if n_oversized == 0:
            break
        oversized = broadcast_if_small(oversized, n_oversized)
        final_blocks.append(anti_join(blocks, oversized, ["block"]))
        blocks_to_split = among(blocks, oversized, ["block"])
        if depth == 1:
            blocks_to_split = pin_as_table(blocks_to_split)
        blocks = blocks_to_split.selectExpr(
            "*", f"explode(sequence(place + 1, {max_unmatched} + {depth})) AS next"
        ).selectExpr(
            *contracts.columns,
            "xxhash64(block, try_element_at(words, next)) AS block",
            "next AS place",
        )
    return union_all(*final_blocks, blocks).select(
        *_DETAIL_COLUMNS, *_SKETCH_COLUMNS, "block"
    )
