"""Tests for the corpus pipeline. All documents, toxic terms and credentials are synthetic."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    make_documents_df,
    make_df,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_ITEM = generate_text(500, 20)
LABELLED_TEXTS = [
    f"{generate_text(n)} grubnik" if n % 4 == 0 else generate_text(n)
    for n in range(120)
]
INJECTED_TEXTS = {
    200: f"{generate_text(200)} Grubnik!",
    201: generate_text(201, 3000),
    202: f"{generate_text(201, 3000)} edited",
    203: generate_text(201, 3000),
    204: f"{generate_text(204)} {BENCHMARK_ITEM}",
    205: f"{generate_text(205)} password=not-a-real-one-123 end",
    # 206 is filtered out as toxic before deduplication, so its near-duplicate 207 is kept despite the higher ID.
    206: f"{generate_text(206, 3000)} grubnik",
    207: generate_text(206, 3000),
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_documents_df(
            spark,
            [*LABELLED_TEXTS, *INJECTED_TEXTS.values()],
            [*range(len(LABELLED_TEXTS)), *INJECTED_TEXTS],
        ),
        "labels": make_df(
            spark,
            [(n, 1, int(n % 4 == 0)) for n in range(len(LABELLED_TEXTS))],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": make_df(spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_tokenized_output_reflects_all_stages(spark, corpus, tokenizer_file):
    expected = {n: text for n, text in enumerate(LABELLED_TEXTS) if n % 4}
    expected |= {
        201: INJECTED_TEXTS[201],
        205: f"{generate_text(205)} password=[SECRET] end",
        207: INJECTED_TEXTS[207],
    }
    tokenizer = Tokenizer.from_file(tokenizer_file)
    actual = sorted(
        (row["doc_id"], row["ids"])
        for row in corpus_pipeline.run(spark, corpus).collect()
    )
    assert actual == [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in expected.items()
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, corpus, name, stage):
    edge_cases_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS[:-1], generate_text(1, 20_000)]
    )
    nulls_df = make_df(
        spark, [(None,) * len(edge_cases_df.columns)] * 2, edge_cases_df.schema
    )
    docs_df = with_clashing_columns(edge_cases_df.union(nulls_df))
    result_df = stage(spark, docs_df, corpus)
    if name == "simhash_near_dedup":
        assert collect_multiset(result_df) == collect_multiset(
            docs_df.filter("doc_id NOT IN (1, 2)")
        )
    elif name == "bpe_encode_decode":
        assert collect_multiset(result_df.select("doc_id")) == collect_multiset(
            docs_df.select("doc_id")
        )
    else:
        assert collect_multiset(result_df) == collect_multiset(docs_df)
    assert stage(spark, make_documents_df(spark, []), corpus).collect() == []
