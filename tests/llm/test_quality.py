import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tendertrace.llm.jobs import QUALITY_METRICS, quality_verdicts
from tendertrace.llm.quality import (
    RULES,
    TOO_SHORT,
    QualityRule,
    apply_rules,
    estimate_rules,
    order_rules,
)
from tendertrace.llm.statements import QUALITY_VERDICTS_SQL
from tendertrace.llm.text_profile import Profile
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_df,
    generate_text,
    with_clashing_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Synthetic low-quality texts, keyed by the first rule each one fails.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repetitive": f"{generate_text(2, 26)} {generate_text(3, 50)} {generate_text(2, 26)}",
    "repeated_lines": generate_text(4, 400) + "\nmenu" * 9,
    "symbols": generate_text(5, 100).replace(" ", " #", 11),
    "exclamations": generate_text(6, 100).replace(" ", "! ", 26),
    "capitals": generate_text(7).upper(),
    "few_letters": " ".join(str(n) for n in range(1000, 1080)),
    "word_length": " ".join(generate_text(n, 5).replace(" ", "") for n in range(60)),
}
CLEAN_TEXTS = [
    generate_text(1, 50),
    generate_text(8, 60_000),
    generate_text(9, 200, "cc"),
    generate_text(5, 100).replace(" ", " #", 10),
]


def compute_reference_metrics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "é ", "a\n", "#", "\n", "\r", " ", " "]), max_size=25
        ).map("".join),
        max_size=5,
    )
)
def test_metrics_match_reference(texts):
    profile = Profile(pa.array(texts, pa.string()))
    assert list(zip(*(getattr(profile, name) for name in QUALITY_METRICS))) == [
        compute_reference_metrics(text) for text in texts
    ]


def test_rules_reject_low_quality_texts_regardless_of_order(spark):
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, [*LOW_QUALITY_TEXTS.values(), *CLEAN_TEXTS, *EDGE_CASE_TEXTS]
        )
    )
    expected = [
        *LOW_QUALITY_TEXTS,
        *[None] * len(CLEAN_TEXTS),
        *["too_short"] * len(EDGE_CASE_TEXTS),
    ]
    assert collect_by_id(apply_rules(docs_df, RULES), "rejected_by") == expected
    assert collect_by_id(
        apply_rules(docs_df, RULES[::-1], QUALITY_METRICS), "kept"
    ) == [rule is None for rule in expected]


def test_rejected_texts_skip_later_rules(spark):
    reject_batch_if_any_short = QualityRule(
        "later",
        lambda profile: np.full(len(profile.texts), (profile.n_words < 50).any()),
    )
    docs_df = make_documents_df(spark, ["short", generate_text(1)]).coalesce(1)
    assert collect_by_id(
        apply_rules(docs_df, [TOO_SHORT, reject_batch_if_any_short]), "kept"
    ) == [False, True]


def test_rules_are_profiled_independently_and_ordered_by_rejections_per_second(spark):
    estimates = estimate_rules(
        make_documents_df(spark, ["a", "b", "c c c c", generate_text(1)]), RULES[:2]
    ).collect()
    assert {row["rule"]: (row["n_tried"], row["n_rejected"]) for row in estimates} == {
        "too_short": (4, 3),
        "repetitive": (4, 1),
    }
    assert all(row["seconds"] > 0 for row in estimates)

    rule_stats = [("too_short", 10, 1.0), ("repetitive", 30, 6.0), ("symbols", 2, 0.1)]
    ordered_rules = order_rules(
        RULES[:4],
        make_df(spark, rule_stats, "rule string, n_rejected long, seconds double"),
    )
    assert [rule.name for rule in ordered_rules] == [
        "symbols",
        "too_short",
        "repetitive",
        "repeated_lines",
    ]


def test_handles_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert order_rules(RULES, estimate_rules(empty_df)) == list(RULES)
    assert apply_rules(empty_df, RULES).collect() == []


def test_job_matches_reference_metrics_and_labels_on_sample_data(
    spark, sample_tables, sample_rows
):
    rows_by_id = {
        row["doc_id"]: row
        for row in quality_verdicts(spark, str(sample_tables)).collect()
    }
    for doc in sample_rows("documents"):
        n_words, *_, n_repeat_words = metrics = compute_reference_metrics(doc["text"])
        assert rows_by_id[doc["doc_id"]][1:7] == (
            *metrics,
            n_words < 50 or 2 * n_repeat_words > n_words,
        )
    assert not any(row["kept"] and row["base_failed"] for row in rows_by_id.values())
    labelled_rows = [
        (rows_by_id[label["doc_id"]], label["quality"])
        for label in sample_rows("labels")
    ]
    is_correct = [
        row["kept"] == quality_label
        for row, quality_label in labelled_rows
        if not row["base_failed"]
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_job_matches_sql_on_sample_data(spark, sample_tables):
    assert_matches_sql(
        quality_verdicts(spark, str(sample_tables)), QUALITY_VERDICTS_SQL, sample_tables
    )
