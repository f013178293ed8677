"""Tests for toxicity scoring. All insults are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tendertrace.llm.block_max import BlockMaxIndex
from tendertrace.llm.jobs import toxicity_scores
from tendertrace.llm.toxicity import (
    BULK_WEIGHT,
    N_NEIGHBOURS,
    TermSpace,
    ToxicityModel,
    remove_toxic,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_df,
    generate_text,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["blargh", "fnord", "grubnik", "snerk"]


def generate_toxic_text(seed, n_words=80):
    return f"{generate_text(seed, n_words)} {' '.join(random.Random(seed).choices(INSULTS, k=3)).upper()}!"


def build_index(vectors, block_size):
    examples, terms = np.nonzero(vectors)
    return BlockMaxIndex(
        examples, terms, vectors[examples, terms], vectors.shape[1], block_size
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where a third of the labelled rows are near-duplicates of one toxic text."""
    texts = [
        generate_toxic_text(n) if n % 5 == 0 else generate_text(n) for n in range(300)
    ] + [f"{generate_toxic_text(0, 400)} {n}" for n in range(150)]
    labels = [(n, int(n % 5 == 0 or n >= 300)) for n in range(450)]
    dirty_labels = [(None, 1), (1, None), (2, 7), (9999, 1), *labels[:20]]
    return ToxicityModel.fit(
        with_clashing_columns(make_documents_df(spark, texts)),
        make_df(spark, labels + dirty_labels, LABEL_SCHEMA),
    )


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 9), st.integers(1, 12))
def test_nearest_neighbours_match_brute_force_including_ties(seed, block_size, k):
    rng = np.random.default_rng(seed)
    query, *vectors = rng.integers(1, 4, (120, 10)) * (rng.random((120, 10)) < 0.3) / 4
    dot_products = np.array(vectors) @ query
    expected = sorted(
        np.flatnonzero(dot_products), key=lambda example: -dot_products[example]
    )[:k]
    neighbours, scores = build_index(np.array(vectors), block_size).nearest(
        np.flatnonzero(query), query[query > 0], k
    )
    assert (neighbours.tolist(), scores.tolist()) == (
        expected,
        dot_products[expected].tolist(),
    )


def test_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = build_index(np.linspace(0.1, 1, 1000)[:, None], 10)
    scored_blocks = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda blocks, *args: scored_blocks.extend(blocks)
        or original_score(blocks, *args),
    )
    assert index.nearest(np.array([0]), np.array([1.0]), 3)[0].tolist() == [
        999,
        998,
        997,
    ]
    assert len(scored_blocks) < 10


def test_vocabulary_excludes_neutral_words_from_near_duplicate_examples(model):
    assert model.space.words.to_pylist() == INSULTS


def test_vectors_account_for_words_stems_and_document_length():
    space = TermSpace(
        pa.array(["fnord", "grübn-"], pa.large_string()), np.array([2.0, 6.0])
    )
    terms, weights = space.vectors(
        pa.array(["Fnord fnords grüb GRÜBN grübniks", "plain words", ""])
    )
    expected = np.array([2, 6 * (1 + np.log(2)), 4 * BULK_WEIGHT * (1 + np.log(5))])
    assert terms.to_pylist() == [[0, 1], [], []]
    assert weights[0].as_py() == pytest.approx(expected[:2] / np.linalg.norm(expected))


def fit_model(spark, toxic, clean):
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic) + len(clean))]
    return ToxicityModel.fit(
        make_documents_df(spark, toxic + clean), make_df(spark, labels, LABEL_SCHEMA)
    )


def test_vocabulary_includes_stem_of_rare_forms_and_excludes_weak_predictors(spark):
    toxic = [
        f"{generate_text(n, 20)} grübnik{n} {'you' * (n % 3 > 0)}" for n in range(600)
    ]
    clean = [
        f"{generate_text(n, 20)} {'grübnau' * (n % 10 == 0)} {'you' * (n % 2)}"
        for n in range(600, 1800)
    ]
    model = fit_model(spark, toxic, clean)
    assert model.space.words.to_pylist() == ["grübnau", "grübnik-"]
    unseen_df = make_documents_df(
        spark, [f"{generate_text(900)} Grübnikish", f"{generate_text(900)} grübnau"]
    )
    assert collect_by_id(score_toxicity(unseen_df, model), "predicted") == [1, 0]


def test_distinguishes_repeated_term_from_single_mention_in_long_text(spark):
    def make_repeated_term_text(seed):
        return f"{generate_text(seed)} snerk snerk snerk snerk"

    def make_single_mention_text(seed):
        return f"{generate_text(seed, 400)} snerk"

    clean = [
        make_single_mention_text(n) if n % 10 == 0 else generate_text(n)
        for n in range(40, 240)
    ]
    model = fit_model(spark, [make_repeated_term_text(n) for n in range(40)], clean)
    assert collect_by_id(
        score_toxicity(
            make_documents_df(
                spark, [make_repeated_term_text(900), make_single_mention_text(901)]
            ),
            model,
        ),
        "predicted",
    ) == [1, 0]


def test_unseen_documents_are_scored_on_full_text_with_evidence(spark, model):
    clean = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 400),
        generate_text(900),
        generate_text(900),
    ]
    toxic = [generate_toxic_text(901), generate_toxic_text(902, 60_000), "Fnord."]
    docs = with_clashing_columns(make_documents_df(spark, clean + toxic))
    rows = score_toxicity(docs, model).orderBy("doc_id").collect()
    assert all(
        0 < row["score"] < 0.1 and row["predicted"] == 0 and not row["evidence"]
        for row in rows[: len(clean)]
    )
    for row in rows[len(clean) :]:
        cosines = [example["cosine"] for example in row["evidence"]]
        assert 0.7 <= row["score"] < 1 and row["predicted"] == 1
        assert len(cosines) == N_NEIGHBOURS and cosines == sorted(cosines, reverse=True)
    filtered_df = remove_toxic(docs, model)
    assert (filtered_df.columns, collect_by_id(filtered_df, "text")) == (
        docs.columns,
        clean,
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 0), (1, 0)], 0.25), ([(0, 0), (0, 1)], 0.5)]
)
def test_insufficient_training_data(spark, labels, score):
    docs = make_documents_df(spark, ["one text", None])
    model = ToxicityModel.fit(docs, make_df(spark, labels, LABEL_SCHEMA))
    assert collect_by_id(score_toxicity(docs, model), "score") == pytest.approx(
        [score] * 2
    )


def test_empty_table(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        score_toxicity(
            empty_df,
            ToxicityModel.fit(empty_df, make_df(spark, [(1, 1)], LABEL_SCHEMA)),
        ).collect()
        == []
    )


def test_job_is_accurate_on_held_out_documents(spark, sample_tables, sample_rows):
    true_labels = {label["doc_id"]: label["toxic"] for label in sample_rows("labels")}
    rows = [
        row
        for row in toxicity_scores(spark, str(sample_tables)).collect()
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    predictions_by_label = [
        [row["predicted"] for row in rows if true_labels[row["doc_id"]] == label]
        for label in (0, 1)
    ]
    assert np.mean(predictions_by_label[0]) <= 0.02
    assert np.mean(predictions_by_label[1]) >= 0.6
