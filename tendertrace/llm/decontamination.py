"""Find and remove training documents that overlap with a benchmark.

Each batch of documents is a shard with its own suffix array, built in the task that reads the batch, so
texts are never shuffled. Every suffix of every benchmark item is binary-searched in every shard.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A document
matches an item if it contains ``window`` consecutive words of it, or all of a shorter item. A benchmark
has ``item_id`` and ``text`` columns. An item without words matches nothing, rows sharing an id form one
item, and a row with a null id produces matches but is omitted from ``item_ids``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertrace.execution import pin_as_table
from tendertrace.llm.arrays import (
    to_list_array,
    factorize,
    lengths_to_offsets,
    lookup_indices,
    ranges,
    list_lengths,
)
from tendertrace.llm.suffix_array import SEPARATOR, SuffixArray
from tendertrace.llm.tasks import apply_arrow_udf, sanitize_text
from tendertrace.llm.words import tokenize_bytes
from tendertrace.operators.joins import lookup, union_all

WORD_BYTES = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
WINDOW_WORDS = 10
# The benchmark is broadcast in blocks of at most this size, with one pass over the documents per block.
BLOCK_BYTES = 8 << 20
SPAN_TYPE = "struct<start long, end long, item_id string>"
OVERLAP_SCHEMA = (
    f"n_words long, longest_match long, longest_start long, spans array<{SPAN_TYPE}>"
)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and the overlap between its ``text`` and the benchmark.

    ``spans`` holds the passages matching each item as end-exclusive word offsets; ``item_ids`` lists those
    items in sorted order, and ``n_hit`` counts the words, out of ``n_words``, covered by any span.
    ``longest_match`` is the length of the longest run of words shared with an item, even if below ``window``,
    and ``longest_start`` is the offset of the first such run, or null if there is none. A null text has no
    words. Ids may be null or duplicated; other columns are ignored.
    """
    first_col, *remaining_cols = _iter_overlap_columns(benchmark, window, block_bytes)
    digest = F.sha2(sanitize_text("text"), 256).alias("digest")

    def select_overlaps(overlap_col: Column) -> DataFrame:
        overlaps = docs.select("doc_id", digest, overlap_col.alias("found")).select(
            "doc_id", "digest", "found.*"
        )
        return overlaps.withColumn(
            "longest",
            F.struct("longest_match", (-F.col("longest_start")).alias("earliness")),
        )

    overlaps = select_overlaps(first_col)
    if remaining_cols:
        block_overlaps = (
            pin_as_table(
                select_overlaps(overlap_col)
                .select("digest", "longest", "spans")
                .distinct()
            )
            for overlap_col in remaining_cols
        )
        other_overlaps = union_all(*block_overlaps).groupBy("digest")
        other_overlaps = other_overlaps.agg(
            F.max("longest").alias("other"),
            F.flatten(F.collect_list("spans")).alias("more"),
        )
        overlaps = lookup(overlaps, other_overlaps, ["digest"]).withColumns(
            {
                "longest": F.greatest("longest", "other"),
                "spans": F.concat("spans", "more"),
            }
        )
    return overlaps.withColumn("spans", F.sort_array("spans")).select(
        "doc_id",
        "n_words",
        _count_covered_positions(F.col("spans")).alias("n_hit"),
        F.sort_array(F.array_distinct(F.array_compact("spans.item_id"))).alias(
            "item_ids"
        ),
        "longest.longest_match",
        (-F.col("longest.earliness")).alias("longest_start"),
        "spans",
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows whose ``text`` matches a benchmark item. All columns, null texts and duplicate rows are kept."""
    for block_idx, overlap_col in enumerate(
        _iter_overlap_columns(benchmark, window, block_bytes)
    ):
        # Materialise between passes so that an executor holds only one block in memory at a time.
        docs = (pin_as_table(docs) if block_idx else docs).filter(
            F.size(overlap_col["spans"]) == 0
        )
    return docs


@dataclass(frozen=True)
class _Items:
    """A benchmark block as a flat array of word ids, with a separator after each item.

    For each position, ``item`` indexes ``ids``, and ``window`` is the length of the window that starts there, or 0.
    """

    vocabulary: pa.Array
    ids: pa.Array
    words: np.ndarray
    item: np.ndarray
    window: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window: int) -> "_Items":
        words = _tokenize(block["text"].combine_chunks())
        word_ids, vocabulary = factorize(words.values)
        item_ids = pc.dictionary_encode(
            block["item_id"].combine_chunks(), null_encoding="encode"
        )
        n_words = list_lengths(words)
        window_lengths = np.repeat(np.minimum(n_words, window), n_words + 1)
        remaining = -ranges(-n_words, n_words + 1)
        item_idx = np.repeat(item_ids.indices.to_numpy().astype(np.int64), n_words + 1)
        return cls(
            vocabulary,
            item_ids.dictionary,
            _insert_separators(word_ids, n_words),
            item_idx,
            window_lengths * (remaining >= window_lengths),
        )


def _iter_overlap_columns(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[Column]:
    """Yield a column per benchmark block with the block's overlap with ``text``. Always yields at least one."""
    spark = benchmark.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    ).distinct()
    for block in _split_into_blocks(items, block_bytes):
        yield _build_overlap_column(spark, block.toArrow(), window)


def _build_overlap_column(spark: SparkSession, block: pa.Table, window: int) -> Column:
    """Broadcast a block and return its overlap column.

    Shards are made as large as the block, so that a larger benchmark costs no more per byte of the corpus.
    """
    broadcast_items = spark.sparkContext.broadcast(_Items.of(block, window))
    return apply_arrow_udf(
        spark,
        sanitize_text("text"),
        OVERLAP_SCHEMA,
        lambda texts: _search_shard(texts, broadcast_items.value),
        block.nbytes,
    )


def _split_into_blocks(
    items: DataFrame, block_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively halve the items by hash until each block fits in ``block_bytes`` or holds a single item."""
    size, n_items = items.agg(
        F.sum(F.octet_length("text") + 8), F.count_distinct(F.struct("item_id"))
    ).first()
    if n_items <= 1 or size <= block_bytes:
        yield items
        return
    in_first_half = F.xxhash64(F.lit(depth), "item_id") < 0
    for condition in (in_first_half, ~in_first_half):
        yield from _split_into_blocks(items.filter(condition), block_bytes, depth + 1)


def _tokenize(texts: pa.Array) -> pa.LargeListArray:
    return tokenize_bytes(pc.ascii_lower(texts), WORD_BYTES)


def _insert_separators(word_ids: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.insert(word_ids, np.cumsum(n_words), SEPARATOR)


def _search_shard(texts: pa.Array, items: _Items) -> list:
    words = _tokenize(texts)
    n_words = list_lengths(words)
    shard = SuffixArray(
        _insert_separators(lookup_indices(items.vocabulary, words.values), n_words)
    )
    doc_starts = lengths_to_offsets(n_words + 1)[:-1]

    # A suffix falls in one range per matched word, so the number of ranges covering it is its match length.
    deltas = np.zeros(len(shard.suffixes) + 1, np.int64)
    window_matches = [np.zeros((0, 4), np.int64)]
    for length, starts, low, high in shard.search(
        items.words, items.window.max(initial=1)
    ):
        deltas[np.unique(low)] += 1
        deltas[np.unique(high)] -= 1
        matches = np.column_stack([items.item[starts], low, high, items.window[starts]])
        window_matches.append(matches[items.window[starts] == length])
    match_lengths = np.zeros(len(shard.words), np.int64)
    match_lengths[shard.suffixes] = np.cumsum(deltas)[:-1]
    longest_match, offset_from_end = np.divmod(
        np.maximum.reduceat(
            match_lengths * len(match_lengths) + np.arange(len(match_lengths))[::-1],
            doc_starts,
        ),
        len(match_lengths),
    )
    longest_start = pa.array(
        len(match_lengths) - 1 - offset_from_end - doc_starts, mask=longest_match == 0
    )

    item_idx, start, end = _merge_overlapping_matches(
        shard, np.unique(np.concatenate(window_matches), axis=0)
    )
    doc_idx = np.searchsorted(doc_starts, start, "right") - 1
    fields = {
        "start": start - doc_starts[doc_idx],
        "end": end - doc_starts[doc_idx],
        "item_id": items.ids.take(item_idx),
    }
    spans = to_list_array(
        pa.record_batch(fields).to_struct_array(),
        np.bincount(doc_idx, minlength=len(texts)),
    )
    return [n_words, longest_match, longest_start, spans]


def _merge_overlapping_matches(
    shard: SuffixArray, window_matches: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each item's overlapping window matches; return item indices, starts and ends, sorted by start."""
    item_idx, low, high, length = window_matches.T
    # Offset each item into a disjoint range, so that a single sweep merges the intervals of all items.
    stride = len(shard.words) + 1
    starts = (
        np.repeat(item_idx * stride, high - low)
        + shard.suffixes[ranges(low, high - low)]
    )
    ends = np.sort(starts + np.repeat(length, high - low))
    starts.sort()
    is_span_start = starts >= np.append(0, ends[:-1])
    item_idx, start = np.divmod(starts[is_span_start], stride)
    end = ends[np.roll(is_span_start, -1)] % stride
    order = np.argsort(start)
    return item_idx[order], start[order], end[order]


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. ``spans`` must be sorted by start."""

    def make_state(n: Column, end: Column) -> Column:
        return F.struct(n.cast("long").alias("n"), end.cast("long").alias("end"))

    def add_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        return make_state(acc["n"] + end - F.greatest(acc["end"], span["start"]), end)

    return F.aggregate(spans, make_state(F.lit(0), F.lit(0)), add_span)["n"]
