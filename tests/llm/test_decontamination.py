import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tendertrace.llm.decontamination import find_overlaps, remove_contaminated
from tendertrace.llm.jobs import benchmark_overlap
from tendertrace.llm.statements import BENCHMARK_OVERLAP_SQL
from tendertrace.llm.suffix_array import SEPARATOR, SuffixArray
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    sha256_hex,
    make_documents_df,
    make_df,
    generate_text,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def make_window_counter(items, window_size):
    """Return a brute-force n-gram matcher that maps a text to (word count, matched word count, matched item IDs)."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window_size]].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))

    def count_overlaps(text):
        words, matched_positions, matched_ids = split_words(text), set(), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions |= set(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]]
        return (
            len(words),
            len(matched_positions),
            sorted(str(item_id) for item_id in matched_ids if item_id is not None),
        )

    return count_overlaps


def longest_match(text, items):
    words = split_words(text)
    item_ngrams = {
        item_words[a:b]
        for item_words in (split_words(item) for _, item in items)
        for b in range(len(item_words) + 1)
        for a in range(b)
    }
    length, negated_start = max(
        (
            (b - a, -a)
            for b in range(len(words) + 1)
            for a in range(b)
            if words[a:b] in item_ngrams
        ),
        default=(0, None),
    )
    return length, None if negated_start is None else -negated_start


@given(st.lists(st.integers(SEPARATOR, 2), max_size=60))
def test_suffixes_are_sorted(word_ids):
    words = [*word_ids, SEPARATOR]
    suffix_starts = SuffixArray(np.array(words)).suffixes.tolist()
    suffixes = [
        words[start : words.index(SEPARATOR, start) + 1] for start in suffix_starts
    ]
    assert suffixes == sorted(suffixes)
    assert sorted(suffix_starts) == [
        position for position, word in enumerate(words) if word != SEPARATOR
    ]


@pytest.mark.parametrize("block_bytes", [150, 10**6])
def test_overlaps_match_brute_force_for_any_block_size(spark, block_bytes):
    rng = random.Random(3)

    def text(max_words):
        return " ".join(rng.choices(["a", "B", "c,", "é"], k=rng.randint(3, max_words)))

    items = [(rng.choice([None, *range(8, 16)]), text(9)) for _ in range(14)] + [
        (1, None),
        (2, "..."),
    ]
    texts = [f"{text(20)} other {text(20)}" for _ in range(60)] + ["", "unheard of"]
    docs_df = make_documents_df(spark, texts)
    benchmark_df = make_df(spark, items * 2, ITEM_SCHEMA)
    rows = (
        find_overlaps(docs_df, benchmark_df, 5, block_bytes).orderBy("doc_id").collect()
    )
    count_overlaps = make_window_counter(items, 5)
    assert [tuple(row[1:6]) for row in rows] == [
        (*count_overlaps(text), *longest_match(text, items)) for text in texts
    ]
    clean_rows = remove_contaminated(docs_df, benchmark_df, 5, block_bytes).collect()
    assert sorted(row["doc_id"] for row in clean_rows) == [
        row["doc_id"] for row in rows if not row["n_hit"]
    ]


def test_overlap_span_requires_at_least_ten_words(spark):
    item_words = [f"w{n}" for n in range(30)]
    texts = [
        " ".join(["x", "y", *item_words[4:end], "z"]).upper() for end in (13, 14, 30)
    ]
    rows = (
        find_overlaps(
            make_documents_df(spark, texts),
            make_df(spark, [(7, ", ".join(item_words))], ITEM_SCHEMA),
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row["longest_match"], [tuple(span) for span in row["spans"]]) for row in rows
    ] == [
        (9, []),
        (10, [(2, 12, "7")]),
        (26, [(2, 28, "7")]),
    ]


def test_matches_long_benchmark_item_in_full(spark):
    item = generate_text(1, 30_000)
    row = find_overlaps(
        make_documents_df(spark, [f"intro {item}"]),
        make_df(spark, [(1, item)], ITEM_SCHEMA),
    ).first()
    assert (row["n_hit"], row["longest_match"], row["longest_start"]) == (
        30_000,
        30_000,
        1,
    )


def test_handles_edge_case_long_and_duplicate_rows_and_preserves_columns(spark):
    item = generate_text(1, 12)
    texts = [
        *EDGE_CASE_TEXTS,
        "ta " * 100_000,
        "clean",
        "clean",
        f"{generate_text(2, 100_000)} {item}",
        item,
        item,
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, texts, [None] * len(texts))
    )
    benchmark_df = with_clashing_columns(make_df(spark, [(1, item)], ITEM_SCHEMA))
    clean_df = remove_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert [row["text"] for row in clean_df.collect()] == texts[:-3]
    assert [row["n_hit"] for row in find_overlaps(docs_df, benchmark_df).collect()] == [
        0
    ] * (len(texts) - 3) + [12] * 3


def test_handles_empty_inputs(spark):
    assert (
        remove_contaminated(
            make_documents_df(spark, ["a b", None]), make_df(spark, [], ITEM_SCHEMA)
        ).count()
        == 2
    )
    assert (
        find_overlaps(
            make_documents_df(spark, []), make_df(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_job_matches_brute_force_on_sample_data(spark, sample_tables, sample_rows):
    count_overlaps = make_window_counter(
        [(item["item_id"], item["text"]) for item in sample_rows("benchmark")], 10
    )
    overlaps_by_id = {
        doc["doc_id"]: count_overlaps(doc["text"]) for doc in sample_rows("documents")
    }
    expected = {
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256_hex(",".join(item_ids)),
            n_hit > 0,
        ): 1
        for doc_id, (n_words, n_hit, item_ids) in overlaps_by_id.items()
    }
    assert (
        collect_multiset(
            benchmark_overlap(spark, str(sample_tables)).drop(
                "longest_match", "longest_start"
            )
        )
        == expected
    )
    assert any(row[-1] for row in expected)


def test_job_matches_sql_on_sample_data(spark, sample_tables):
    assert_matches_sql(
        benchmark_overlap(spark, str(sample_tables)),
        BENCHMARK_OVERLAP_SQL,
        sample_tables,
    )
