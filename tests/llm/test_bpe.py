import json
import random
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles
from tokenizers import Tokenizer

from tendertrace.llm.bpe.coding import compile_lexicon, decode, encode, load_codec
from tendertrace.llm.bpe.lexicon import Lexicon
from tendertrace.llm.bpe.merging import BpeMerger
from tendertrace.llm.bpe.splitting import PreTokenizer
from tendertrace.llm.jobs import token_digests
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    sha256_hex,
    make_documents_df,
    make_df,
    generate_text,
    with_clashing_columns,
)

# Synthetic fragments that cover edge cases in normalisation and pre-tokenization.
FRAGMENTS = [
    *"aAsStdm'!.1 \n \x1c\x85İΣß̸́<>가Å²漢\U0001f600",
    *(
        "re",
        "ll",
        "ve",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "aaaa",
    ),
]


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def own_ids(tokenizer_file):
    config = json.loads(Path(tokenizer_file).read_bytes())
    pre_tokenizer = PreTokenizer(config)
    merger = BpeMerger(config)

    def encode_texts(texts):
        return [
            merger.encode(words.values).flatten().to_pylist()
            for words in pre_tokenizer.words(pa.array(texts, pa.string()))
        ]

    return encode_texts


def encode_with_reference(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=4)
)
def test_pre_tokenization_and_merging_match_reference(library, own_ids, texts):
    assert own_ids(texts) == encode_with_reference(library, texts)


def test_encoding_matches_reference_across_unicode_scripts(library, own_ids):
    code_points = [
        *range(0x3400),
        *range(0x3400, 0xD800, 17),
        *range(0xF900, 0x20000, 3),
        *range(0x20000, sys.maxunicode, 997),
    ]
    texts = [
        "".join(map(chr, code_points[start : start + 40]))
        for start in range(0, len(code_points), 40)
    ]
    assert own_ids(texts) == encode_with_reference(library, texts)


def test_encoding_matches_reference_for_long_words(library, own_ids):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("etaoinshr", k=length))
        for length in (63, 64, 65, 500, 5000)
    ] + ["a" * 999, "!" * 999]
    assert own_ids(texts) == encode_with_reference(library, texts)


@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.lists(st.integers(0, 3), min_size=1, max_size=3),
    ),
    st.lists(st.text("abcé", min_size=1, max_size=5)),
)
def test_lexicon_lookup_matches_only_compiled_entries(entries, extra_words):
    queries = [*entries, *extra_words]
    actual = Lexicon.compile(entries).look_up(pa.array(queries, pa.string()))
    assert actual.to_pylist() == [entries.get(word, []) for word in queries]


def test_lexicon_shares_suffixes_and_uses_zero_copy_mmap(tmp_path):
    entries = {
        stem + suffix: [n, 10 + m]
        for n, stem in enumerate(("walk", "talk"))
        for m, suffix in enumerate(("ed", "ing"))
    }
    (tmp_path / "lexicon").write_bytes(Lexicon.compile(entries).to_bytes())
    lexicon = Lexicon.map_file(str(tmp_path / "lexicon"))
    # Expected states: start, one before each letter of "alk", branch, three within the suffixes, end of word and sink.
    assert lexicon.n_states == 10
    assert not lexicon.targets.flags.owndata and not lexicon.targets.flags.writeable
    assert lexicon.look_up(pa.array(["talking", "talk"])).to_pylist() == [[1, 11], []]


@pytest.mark.parametrize("max_words", [0, 30, 100_000])
def test_encode_and_decode_match_reference_for_any_lexicon_size(
    spark, library, tokenizer_file, max_words
):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(1, 400)] * 2,
        generate_text(2, 30_000),
        "It's over<|endoftext|>we'll see <|endoftext|>",
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, texts))
    codec = compile_lexicon(docs_df, load_codec(spark, tokenizer_file), max_words)
    rows = decode(encode(docs_df, codec), codec).orderBy("doc_id").collect()
    expected = encode_with_reference(library, texts)
    assert [row["ids"] for row in rows] == expected
    assert [row["decoded"] for row in rows] == [
        library.decode(ids, skip_special_tokens=False) for ids in expected
    ]
    assert {row["a.b"] for row in rows} == {"mine"}
    assert (Lexicon.map_file(SparkFiles.get(codec.lexicon)).n_states > 1) == (
        max_words > 0
    )


def test_handles_empty_input_and_invalid_token_ids(spark, tokenizer_file):
    codec = compile_lexicon(
        make_documents_df(spark, []), load_codec(spark, tokenizer_file)
    )
    assert encode(make_documents_df(spark, []), codec).collect() == []
    invalid_ids_df = make_df(
        spark, [(None,), ([None, -1, 518, 10**6],)], "ids array<int>"
    )
    assert [row["decoded"] for row in decode(invalid_ids_df, codec).collect()] == [
        "",
        "the</w>",
    ]


def test_rejects_unsupported_tokenizer(spark, tokenizer_file, tmp_path):
    (tmp_path / "cased.json").write_text(
        json.dumps(json.loads(Path(tokenizer_file).read_bytes()) | {"normalizer": None})
    )
    with pytest.raises(ValueError, match="word ends"):
        load_codec(spark, tmp_path / "cased.json")


def test_job_matches_reference_on_sample_data(
    spark, library, sample_tables, sample_rows
):
    docs = sample_rows("documents")
    expected = {
        (
            doc["doc_id"],
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(library.decode(ids, skip_special_tokens=False)),
        )
        for doc, ids in zip(
            docs, encode_with_reference(library, [doc["text"] for doc in docs])
        )
    }
    assert collect_multiset(token_digests(spark, str(sample_tables))) == dict.fromkeys(
        expected, 1
    )
