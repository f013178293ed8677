"""Corpus pipeline: filter toxic documents, deduplicate, decontaminate, redact secrets and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and
processes all of ``docs``. Null text is treated as empty, empty input produces empty output, and columns
that a stage does not reference pass through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertrace.execution import pin_as_table
from tendertrace.llm.bpe.coding import decode, encode
from tendertrace.llm.decontamination import remove_contaminated
from tendertrace.llm.jobs import build_codec, read_table, train_toxicity_model
from tendertrace.llm.markov import RandomnessModel, build_training_samples
from tendertrace.llm.secret_scan import redact_secrets
from tendertrace.llm.simhash import drop_near_duplicates
from tendertrace.llm.toxicity import remove_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic using labelled examples in ``sf_dir``. Duplicate rows get the same result."""
    return remove_toxic(docs, train_toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. All blank texts form one group."""
    return drop_near_duplicates(docs)


def without_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by the benchmark in ``sf_dir``. Duplicate rows get the same result."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def with_secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` without dropping rows. Null texts keep their original count."""
    redacted = redact_secrets(docs, RandomnessModel.fit(build_training_samples(docs)))
    return redacted.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, token ``ids``, ``n_tokens`` and the ``decoded`` text."""
    codec = build_codec(docs)
    encoded = encode(docs.select("doc_id", "text"), codec)
    return decode(
        encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens")),
        codec,
    )


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_quotes),
    ("secret_scan", with_secrets_masked),
    ("bpe_encode_decode", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = pin_as_table(stage(spark, docs, sf_dir))
    return docs
