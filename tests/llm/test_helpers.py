import re
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tendertrace.llm.expressions import prefix_scan
from tendertrace.llm.sampling import sample_rows, sample_texts
from tendertrace.llm.tasks import (
    apply_arrow_udf,
    with_computed_columns,
    with_struct_fields,
)
from tendertrace.llm.words import tokenize_bytes, character_ngrams, tokenize_lowercase
from tests.llm.corpus import collect_multiset, make_df, generate_text


@given(st.lists(st.text("ab é\n\t漢"), max_size=6), st.integers(0, 2))
def test_tokens_do_not_cross_text_boundaries(texts, offset):
    batch = pa.array(texts, pa.string())[offset:]
    assert tokenize_bytes(batch).to_pylist() == [
        re.findall(r"[^ \n\t]+", text) for text in texts[offset:]
    ]


def test_unicode_tokenization_and_character_ngrams():
    words = tokenize_lowercase(pa.array(["Ça—VA? 42", "", "漢字"]), r"\p{L}")
    assert words.to_pylist() == [["ça", "va"], [], ["漢字"]]
    assert character_ngrams(words.values[:1], 3).to_pylist() == [[" ça", "ça "]]
    assert character_ngrams(words.values[:1], 5).to_pylist() == [[]]


def test_prefix_scan_accumulates_across_block_boundaries(spark):
    arrays = [list(range(n, 0, -1)) for n in (0, 1, 255, 256, 257, 1000)]
    df = make_df(spark, [(numbers,) for numbers in arrays], "numbers array<int>")
    actual = df.select(
        prefix_scan(F.col("numbers")), prefix_scan(F.col("numbers"), F.greatest)
    ).collect()
    assert [tuple(row) for row in actual] == [
        (list(accumulate(a)), list(accumulate(a, max))) for a in arrays
    ]


def test_invalid_utf8_is_replaced_in_udf_input(spark):
    # Synthetic byte sequence that is not valid UTF-8.
    invalid_utf8_df = spark.range(1).selectExpr("CAST(X'61FF62' AS string) AS text")
    assert (
        with_computed_columns(
            invalid_utf8_df, "text", "seen string", lambda texts: [texts]
        ).first()["seen"]
        == "a�b"
    )


def test_merged_batches_preserve_row_alignment(spark):
    df = spark.range(0, 50_000, numPartitions=1)
    echo_col = apply_arrow_udf(
        spark,
        F.col("id"),
        "echo long, size long",
        lambda batch: [batch, [len(batch)] * len(batch)],
        150_000,
    )
    result_df = with_struct_fields(df, echo_col).select(
        F.col("id") == F.col("echo"), "size"
    )
    assert collect_multiset(result_df) == {
        (True, 20_000): 40_000,
        (True, 10_000): 10_000,
    }


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    distinct_rows = [("big", generate_text(seed, 5)) for seed in range(3000)]
    df = make_df(
        spark,
        [*distinct_rows, *[("copies", "always the same")] * 3000, ("rare", "once")],
        "lang string, text string",
    )
    sample = collect_multiset(sample_texts(df, 60, 100_000, by="lang"))
    assert sorted(lang for lang, _ in sample.elements()) == ["big"] * 20 + [
        "copies",
        "rare",
    ]
    assert sample == collect_multiset(
        sample_texts(df.repartition(5), 60, 100_000, by="lang")
    )
    assert (
        400
        < sum(len(text) for _, text in collect_multiset(sample_texts(df, 60, 500)))
        <= 500
    )
    assert sample_rows(df, 7).count() == 7
    with pytest.raises(ValueError, match="cannot hold"):
        sample_texts(df, 2, 1000, by="lang")
