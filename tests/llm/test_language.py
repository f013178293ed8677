import math
from collections import Counter

import pytest

from tendertrace.llm.jobs import document_languages
from tendertrace.llm.language import (
    NGRAM_LENGTHS,
    SMOOTHING_COUNT,
    LanguageModel,
    identify_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    make_df,
    generate_text,
    with_clashing_columns,
)

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(seed, 30 + 10 * n, lang), lang)
    for n, lang in enumerate(SYLLABLES)
    for seed in range(3)
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TRAINING_ROWS, *TRAINING_ROWS, (None, "aa"), ("no label", None)]
    return LanguageModel.fit(
        with_clashing_columns(make_df(spark, rows, LABELLED_SCHEMA))
    )


def features(word, n):
    return (
        [f" {word} "[start : start + n] for start in range(len(word) + 3 - n)]
        if n
        else [word]
    )


def plain_gains(word):
    for n in (None, *NGRAM_LENGTHS):
        counts_per_lang = [
            Counter(
                feature
                for text, label in TRAINING_ROWS
                if label == lang
                for training_word in text.split()
                for feature in features(training_word, n)
            )
            for lang in sorted(SYLLABLES)
        ]
        unseen_prob = SMOOTHING_COUNT / max(
            counts.total() for counts in counts_per_lang
        )
        if known_features := [
            feature
            for feature in features(word, n)
            if any(feature in counts for counts in counts_per_lang)
        ]:
            return [
                sum(
                    math.log(
                        (counts[feature] / counts.total() or unseen_prob) / unseen_prob
                    )
                    for feature in known_features
                )
                / len(known_features)
                for counts in counts_per_lang
            ]
    return [0] * len(SYLLABLES)


def test_scores_match_reference_backoff(spark, model):
    texts = [
        TRAINING_ROWS[0][0].split()[0],
        "takotakotako",
        "xxsch",
        "qaq",
        "q ö mi",
        "ло ta zu",
        "漢字",
    ]
    for text, row in zip(
        texts,
        identify_languages(make_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect(),
    ):
        logits = [
            sum(word_scores) / math.sqrt(len(text.split()))
            for word_scores in zip(*map(plain_gains, text.split()))
        ]
        assert row["lang_pred"] == sorted(SYLLABLES)[logits.index(max(logits))]
        assert row["score"] == pytest.approx(
            math.exp(max(logits)) / sum(map(math.exp, logits)), abs=1e-5
        )


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(8, 2000, 'aa')} {generate_text(9, 60_000, 'cc').upper()}"
    assert (
        identify_languages(make_documents_df(spark, [text]), model).first()["lang_pred"]
        == "cc"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "́"]
    result_df = identify_languages(
        with_clashing_columns(make_documents_df(spark, texts)), model
    )
    has_no_letters = [not any(map(str.isalpha, text or "")) for text in texts]
    assert [
        lang == "und" for lang in collect_by_id(result_df, "lang_pred")
    ] == has_no_letters
    assert [score == 0 for score in collect_by_id(result_df, "score")] == has_no_letters


@pytest.mark.parametrize(("rows", "expected"), [([], "und"), ([("123", "aa")], "aa")])
def test_handles_empty_or_featureless_training_data(spark, rows, expected):
    model = LanguageModel.fit(make_df(spark, rows, LABELLED_SCHEMA))
    assert collect_by_id(
        identify_languages(make_documents_df(spark, ["word"]), model), "lang_pred"
    ) == [expected]
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, sample_tables, sample_rows):
    labels_by_id = {doc["doc_id"]: doc["lang"] for doc in sample_rows("documents")}
    rows = document_languages(spark, str(sample_tables)).collect()
    is_correct = [
        row["lang_pred"] == labels_by_id[row["doc_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert len(rows) == len(labels_by_id)
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0
