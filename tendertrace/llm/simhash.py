"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Text is split on ASCII whitespace, with A-Z lowercased. Its shingles are all n-grams of
``shingle_words`` words, including repeats; a shorter text forms one shingle. A fingerprint bit is
set if it is set in more than half of the shingles' XXH64 hashes, so a tie gives 0, and null and
blank texts have fingerprint 0. Documents are linked if the Hamming distance between their
fingerprints is at most ``max_distance``, and groups are the resulting connected components.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tendertrace.execution import pin_as_table
from tendertrace.llm.arrays import lengths_to_offsets, ranges, list_lengths
from tendertrace.llm.pivots import find_spanning_edges
from tendertrace.llm.tasks import with_computed_columns
from tendertrace.llm.words import tokenize_bytes, to_utf8_buffers
from tendertrace.operators.components import connected_components
from tendertrace.operators.joins import lookup

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42


def with_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text_col: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column with the text's 64-bit SimHash as a signed long."""
    return with_computed_columns(
        docs,
        text_col,
        "fingerprint long",
        lambda texts: [_compute_fingerprints(texts, shingle_words)],
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's smallest id) for each row of ``docs``.

    Rows are grouped by ``text`` alone, so ids may be duplicated or null; a group that has only null ids
    has a null ``component_id``. Other columns are ignored.
    """
    keyed_docs = docs.select(F.col("doc_id").alias("key"), "text")
    fingerprints = pin_as_table(
        with_fingerprints(keyed_docs, shingle_words).drop("text")
    )
    representatives = _find_representatives(fingerprints, max_distance).select(
        "fingerprint", "leader"
    )
    return lookup(fingerprints, representatives, ["fingerprint"]).selectExpr(
        "key AS doc_id", "fingerprint", "leader AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, with all its columns, choosing the smallest ``doc_id`` (nulls last).

    Ties on id are broken by a hash of the text. If the text is also equal, an arbitrary row is kept.
    """
    keyed_docs = docs.select(_row_key().alias("key"), "text")
    fingerprints = with_fingerprints(keyed_docs, shingle_words).drop("text")
    representative_keys = (
        _find_representatives(fingerprints, max_distance)
        .filter("key = leader")
        .select(F.to_json("key").alias("key"))
    )
    # With a string join key and an inner join, deduplication and the join share one shuffle of the texts.
    deduplicated_docs = docs.select(
        F.to_json(_row_key()).alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    return deduplicated_docs.join(representative_keys, "key").select("row.*")


def _row_key() -> Column:
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _find_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``key`` and its group's minimum key as ``leader``."""
    vertices = pin_as_table(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    components = connected_components(find_spanning_edges(vertices, max_distance)).toDF(
        "fingerprint", "component"
    )
    members = pin_as_table(vertices.join(components, "fingerprint"))
    representatives = lookup(
        members,
        members.groupBy("component").agg(F.min("key").alias("leader")),
        ["component"],
    )
    assignments = vertices.join(
        representatives.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return assignments.withColumn("leader", F.coalesce("leader", "key"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = tokenize_bytes(pc.ascii_lower(texts))
    n_words = list_lengths(words)
    shingle_sizes = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - shingle_sizes + 1, 0)

    # Insert a space after every word, so each shingle is a contiguous slice of the buffer.
    data, offsets = to_utf8_buffers(words.values)
    delimited_bytes = np.insert(data, offsets[1:], ord(" ")).tobytes()
    offsets = offsets + np.arange(len(offsets))
    shingle_starts = ranges(lengths_to_offsets(n_words)[:-1], n_shingles)
    slices = zip(
        offsets[shingle_starts].data,
        (offsets[shingle_starts + np.repeat(shingle_sizes, n_shingles)] - 1).data,
    )
    hashes = np.fromiter(
        (xxh64_intdigest(delimited_bytes[start:end], SEED) for start, end in slices),
        "<u8",
        len(shingle_starts),
    )

    hash_bytes = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
    nonempty_rows = np.flatnonzero(n_shingles)
    fingerprint_bytes = np.zeros((len(texts), 8), np.uint8)
    for bit in range(8):
        bit_counts = np.add.reduceat(
            hash_bytes >> bit & 1,
            lengths_to_offsets(n_shingles)[nonempty_rows],
            axis=1,
            dtype=np.int32,
        )
        fingerprint_bytes[nonempty_rows] |= (
            bit_counts > n_shingles[nonempty_rows] // 2
        ).T.astype(np.uint8) << bit
    return fingerprint_bytes.view("<i8").ravel()
