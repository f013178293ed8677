import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tendertrace.llm.jobs import simhash_groups
from tendertrace.llm.pivots import find_spanning_edges
from tendertrace.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    collect_by_id,
    make_documents_df,
    make_df,
    generate_text,
    with_clashing_columns,
)


def compute_reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def compute_reference_components(nodes, links):
    components = {node: {node} for node in nodes}
    for a, b in links:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_links_brute_force(fingerprints: dict, max_distance: int = 4):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b
        and ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A  b\tc\nd e",
        "a b c d a b c d",
        generate_text(1, 70_000),
    ]
    actual = collect_by_id(
        with_fingerprints(with_clashing_columns(make_documents_df(spark, texts))),
        "fingerprint",
    )
    assert [value % 2**64 for value in actual] == [
        compute_reference_simhash(text) for text in texts
    ]


@pytest.mark.parametrize(("limit", "cell_rows"), [(4, 2048), (4, 40), (2, 30), (0, 5)])
def test_spanning_edges_yield_same_components_as_brute_force(spark, limit, cell_rows):
    rng = random.Random(limit)
    values = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(600):
        base = rng.choice([values[0], rng.choice(values)])
        values.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    signed = sorted({value - 2**63 for value in values})
    links = find_spanning_edges(
        make_df(spark, [(value,) for value in signed], "fingerprint long"),
        limit,
        cell_rows,
    ).collect()
    assert compute_reference_components(signed, links) == compute_reference_components(
        signed, find_links_brute_force(dict(zip(signed, signed)), limit)
    )


def test_edge_count_is_bounded_for_dense_cluster(spark):
    cluster_df = spark.range(2**13).toDF("fingerprint")
    assert find_spanning_edges(cluster_df, 4).count() < 10 * 2**13


def test_deduplication_keeps_one_row_per_group(spark):
    original = generate_text(1, 3000)
    other = generate_text(2, 300)
    texts = [
        original,
        original,
        f"{original} tail",
        other,
        other,
        None,
        "",
        generate_text(3),
        generate_text(4),
        generate_text(5),
    ]
    ids = [7, 7, 9, None, 4, 2, 1, None, 5, 5]
    docs = with_clashing_columns(make_documents_df(spark, texts, ids))
    groups = collect_multiset(
        near_duplicate_groups(docs).select("doc_id", "component_id")
    )
    assert groups == {
        (7, 7): 2,
        (9, 7): 1,
        (None, 4): 1,
        (4, 4): 1,
        (2, 1): 1,
        (1, 1): 1,
        (None, None): 1,
        (5, 5): 2,
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_multiset(deduplicated_df.select("doc_id", "text")) == {
        (ids[row], texts[row]): 1 for row in (0, 4, 6, 7, 8, 9)
    }


def test_empty_table(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample(spark, sample_tables, sample_rows):
    fingerprints = {
        doc["doc_id"]: compute_reference_simhash(doc["text"])
        for doc in sample_rows("documents")
    }
    components = compute_reference_components(
        fingerprints, find_links_brute_force(fingerprints)
    )
    expected = {
        (doc_id, f"{value:016x}", components[doc_id]): 1
        for doc_id, value in fingerprints.items()
    }
    assert collect_multiset(simhash_groups(spark, str(sample_tables))) == expected
