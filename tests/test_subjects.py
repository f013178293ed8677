"""Test that the subject similarity join is exact and generates few candidate pairs. All subjects are synthetic."""

from itertools import combinations
from random import Random

import pytest

from tendertrace.operators import joins, pairing, subjects
from tendertrace.plans.splits import similar_subject_pairs
from tests.building import contract, write_tables
from tests.comparing import rows


@pytest.mark.parametrize("similarity", [0.8, 2 / 3])
def test_templated_subjects_yield_all_similar_pairs_from_few_candidates(
    spark, tmp_path, monkeypatch, similarity
):
    rng = Random(0)
    phrases = [
        [(f"p{slot}x{choice}", f"p{slot}y{choice}") for choice in range(4)]
        for slot in range(5)
    ]
    tokens_by_id = {
        f"{n:03d}": {f"place{n}"}.union(*map(rng.choice, phrases)) for n in range(600)
    }
    facts = [
        contract(key, "a", key, 1, "2026-01-01", subject=" ".join(tokens))
        for key, tokens in tokens_by_id.items()
    ]
    similarity_filter = subjects._alike
    candidate_counts = []
    monkeypatch.setattr(
        subjects,
        "_alike",
        lambda df, *args: candidate_counts.append(df.distinct().count())
        or similarity_filter(df, *args),
    )

    result_df = similar_subject_pairs(
        spark, write_tables(tmp_path, facts=facts), similarity=similarity
    )
    jaccard_scores = (
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(tokens_by_id.items(), 2)
    )
    expected = [pair for pair in jaccard_scores if pair[2] >= similarity]
    assert rows(result_df, "contract_id_1", "contract_id_2", "similarity") == expected
    assert candidate_counts[0] < 5 * len(expected)


def test_contracts_in_sparse_time_windows_are_not_replicated_across_blocks(
    spark, tmp_path, monkeypatch
):
    common_prefix = "one two three four five six seven eight nine"
    facts = [
        contract(
            f"{n:03d}",
            "a",
            f"s{n}",
            1,
            f"{1900 + n // 2}-01-01",
            subject=f"{common_prefix} place{n}",
        )
        for n in range(200)
    ]
    find_close_pairs = subjects.close_pairs_across
    row_counts = []
    monkeypatch.setattr(
        subjects,
        "close_pairs_across",
        lambda df, *args: row_counts.append(df.count()) or find_close_pairs(df, *args),
    )

    result_df = similar_subject_pairs(spark, write_tables(tmp_path, facts=facts))
    assert rows(result_df, "contract_id_1", "contract_id_2") == [
        (f"{n:03d}", f"{n + 1:03d}") for n in range(0, 200, 2)
    ]
    assert row_counts == [len(facts)]


def test_only_hot_key_rows_use_tiled_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    monkeypatch.setattr(joins, "ESTIMATE_FROM", 1)
    records = [("hot" if n < 10 else f"key{n // 3}", n % 2, n) for n in range(100)]
    original_match, row_counts = pairing.match, []
    monkeypatch.setattr(
        pairing,
        "match",
        lambda left, right, keys: row_counts.append(right.count())
        or original_match(left, right, keys),
    )

    input_df = spark.createDataFrame(records, "key string, part long, id long")
    result_df = pairing.find_cross_group_pairs(input_df, ["key"], "part", "id")
    expected = [
        (a[2], b[2])
        for a, b in combinations(records, 2)
        if a[0] == b[0] and a[1] != b[1]
    ]
    assert rows(result_df, "id_1", "id_2") == expected
    assert row_counts == [10]
