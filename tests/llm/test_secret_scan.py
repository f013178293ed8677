"""Tests for secret detection and redaction. All credentials are fake."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tendertrace.llm.jobs import secret_spans
from tendertrace.llm.markov import RandomnessModel, build_training_samples
from tendertrace.llm.secret_scan import MASK, find_secrets, redact_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    collect_by_id,
    sha256_hex,
    make_documents_df,
    make_df,
    generate_text,
    uses_python_udf,
    with_clashing_columns,
)

HEX = "0123456789abcdef"
ACCESS = "AKIA" + "TEST" * 4
UNRULED = "q7Zx0LmP9vKt3RwY8bNc2HgD5sJf"
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return RandomnessModel.fit(
        build_training_samples(
            make_documents_df(spark, [generate_text(seed, 300) for seed in range(100)])
        )
    )


def test_rule_spans_match_reference(spark, model):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "secret",
        "=",
        ": ",
        "'",
        " ",
        "\n",
        "\U0001f600",
        "é",
        "AKIA",
        "AB12CD7",
        "abcdef12",
        "ſ",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        HEX[1:],
        HEX,
        ACCESS[:17],
        ACCESS[:18],
        "token=" + "x" * 11,
        f"token={ACCESS}",
        f"é {HEX} " * 3000,
    ]
    result_df = find_secrets(
        with_clashing_columns(make_documents_df(spark, texts)), model
    )
    actual = [
        [tuple(span) for span in spans if span["kind"] != "random"]
        for spans in collect_by_id(result_df, "secrets")
    ]
    assert actual == [find_reference_spans(text) for text in texts]
    assert not uses_python_udf(result_df)


def test_assignment_span_starts_at_key_name(spark, model):
    texts = [f"é Token = '{HEX}'", f"api_key:{UNRULED}", "password = 'too-short'"]
    actual = collect_by_id(
        find_secrets(make_documents_df(spark, texts), model), "secrets"
    )
    assert [list(map(tuple, spans)) for spans in actual] == [
        [("assign", 2, 27), ("hex", 11, 27)],
        [("assign", 0, 36)],
        [],
    ]


def test_job_hashes_full_match_spans_and_skips_short_values(spark, tmp_path):
    expected = {
        f"\U0001f600 TOKEN = '{HEX}'": (1, 0, 1, "assign:2:27,hex:11:27"),
        f"apikey:{ACCESS}": (1, 1, 0, "assign:0:27,access:7:27"),
        # "secret" is consumed as the too-short value of "token", so it cannot start another match.
        "token=secret: " + "x" * 12: (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    make_documents_df(spark, list(expected)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = (
        secret_spans(spark, str(tmp_path))
        .orderBy("doc_id")
        .select("n_assign", "n_access", "n_hex", "base_sha256")
    )
    assert list(map(tuple, result_df.collect())) == [
        (*counts, sha256_hex(spans)) for *counts, spans in expected.values()
    ]


def test_case_folding_is_ascii_only_and_offsets_use_code_points(spark, model):
    value = "x" * 12
    expected = {
        f"to\u212aen={value} \u017fecret={value} ap\u0130key={value}": [],
        f"token\t={value} token=\n{value} {HEX.upper()} {ACCESS.lower()}": [],
        f"\x00\ufeff\U0010ffff\r\nPassWD={value}": [("assign", 5, 24)],
    }
    actual = collect_by_id(
        find_secrets(make_documents_df(spark, list(expected)), model), "secrets"
    )
    assert [
        [tuple(span) for span in spans if span["kind"] != "random"] for spans in actual
    ] == list(expected.values())


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabets[n % 3], k=rng.randint(20, 48)))
        for n in range(300)
    ]
    identifiers = [
        *"internationalization getElementsByTagName MAX_RETRY_ATTEMPTS_ALLOWED src/main/java/org/example".split(),
        *"XMLHttpRequestUpload state-of-the-art-method convert_utf8_to_utf16 ArrayIndexOutOfBoundsException".split(),
        *(
            generate_text(seed, 5).title().replace(" ", "")
            for seed in range(1000, 1100)
        ),
    ]
    flagged = list(
        map(
            bool,
            collect_by_id(
                find_secrets(make_documents_df(spark, keys + identifiers), model),
                "secrets",
            ),
        )
    )
    assert sum(flagged[: len(keys)]) >= 0.95 * len(keys)
    assert [
        identifier
        for identifier, is_flagged in zip(identifiers, flagged[len(keys) :])
        if is_flagged
    ] == []


def test_model_scores_reflect_training_labels(spark):
    samples_df = make_df(
        spark,
        [("abab" * 50, True), ("aabb" * 50, False), (None, True), ("zz", None)],
        "token string, is_random boolean",
    )
    model = RandomnessModel.fit(samples_df)
    alternating_score, repeated_score, empty_score = (
        spark.range(1)
        .select(*(model.bits(F.lit(token)) for token in ("ababab", "aaabbb", "")))
        .first()
    )
    assert repeated_score < empty_score == 0 < alternating_score


def test_redaction_masks_each_merged_span_once(spark, model):
    expected = {
        f"\U0001f600 token = '{HEX}'﻿ and {UNRULED}.": f"\U0001f600 token = '{MASK}'﻿ and {MASK}.",
        f"{HEX}﻿é{ACCESS}": f"{MASK}﻿é{MASK}",
        f"secret: x.{HEX}.y.{HEX}.z!": f"secret: {MASK}!",
        f"{HEX} " * 5000: f"{MASK} " * 5000,
        **{text: text for text in [*EDGE_CASE_TEXTS[:-1], generate_text(7, 50_000)]},
    }
    docs_df = with_clashing_columns(make_documents_df(spark, list(expected)))
    redacted_df = redact_secrets(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    assert collect_by_id(redacted_df, "text") == list(expected.values())


def test_handles_empty_inputs(spark):
    samples_df = build_training_samples(make_documents_df(spark, []))
    assert set(RandomnessModel.fit(samples_df.limit(0)).log_ratios) == {0}
    model = RandomnessModel.fit(samples_df)
    assert find_secrets(make_documents_df(spark, []), model).collect() == []
    texts = [UNRULED, "getElementsByTagName"]
    assert collect_by_id(
        redact_secrets(make_documents_df(spark, texts), model), "text"
    ) == [MASK, texts[1]]


def test_job_matches_reference_on_sample_data(spark, sample_tables, sample_rows):
    def build_expected_row(doc):
        spans = find_reference_spans(doc["text"])
        formatted_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        return (
            doc["doc_id"],
            *(sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES),
            sha256_hex(formatted_spans),
            formatted_spans,
        )

    # Every secret in the sample data matches a regex rule, so the model must not report any extra spans.
    assert collect_multiset(secret_spans(spark, str(sample_tables))) == {
        build_expected_row(doc): 1 for doc in sample_rows("documents")
    }
