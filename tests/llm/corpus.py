"""Small test corpora. All texts, labels and chat turns are synthetic."""

import random
from collections import Counter
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ta ko mi ne ru sa lo pe vi du".split(),
    "bb": "sch ung ber keit ö ä zu pf ein ach".split(),
    "cc": "ло ми ра ст ов ен ки ду на по".split(),
}
# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "count",
    "key",
    "row",
    "words",
    "score",
    "ids",
    "kept",
    "draw",
    "fingerprint",
    "secrets",
    "spans",
    "host",
    "paths",
    "digest",
    "license",
    "page",
    "place",
    "found",
    "toxic",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "Two words",
    "ÀÉÎ Straße İstanbul ΟΔΟΣ é \U0001f600 漢字    \x00\x1f ﻿",
    "123 456 !!! ...",
    "y" * 70_000,
]


def generate_text(seed: int, n_words: int = 80, lang: str = "aa") -> str:
    """Invented words, always the same for a seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_documents_df(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Create a DataFrame with one document per text, numbered from 0 unless ``ids`` are given."""
    rows = [
        (doc_id, text, "aa", "web", text and len(text) or 0)
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_COLUMNS))


def collect_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, ordered by the DataFrame's first column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[0])]


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
