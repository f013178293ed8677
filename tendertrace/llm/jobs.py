"""Jobs that run each operator with its production settings on a directory of corpus tables.

The jobs report on every row, with digests in place of large results, so that two runs or two
implementations can be compared cheaply. Models are trained on two thirds of the documents, split by
id, and the reports flag the rest as ``held_out``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertrace.llm import quality
from tendertrace.llm.bpe.coding import (
    Codec,
    compile_lexicon,
    decode,
    encode,
    load_codec,
)
from tendertrace.llm.chat import format_chats
from tendertrace.llm.decontamination import find_overlaps
from tendertrace.llm.extraction import extract_main_text
from tendertrace.llm.language import LanguageModel, identify_languages
from tendertrace.llm.licenses import scan_licenses
from tendertrace.llm.markov import RandomnessModel, build_training_samples
from tendertrace.llm.secret_scan import CANDIDATE_RULE, RULES, find_secrets
from tendertrace.llm.simhash import near_duplicate_groups
from tendertrace.llm.toxicity import ToxicityModel, score_toxicity

TOKENIZER_FILE = "word_bpe_49k.json"
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``pages``, ``conversations`` or ``files``."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` hashes into the third held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def train_toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    """Fit the toxicity model on the labels that are not held out."""
    labels = read_table(spark, source, "labels").filter(~is_held_out())
    return ToxicityModel.fit(read_table(spark, source, "documents"), labels)


def build_codec(docs: DataFrame, tokenizer_file: str | None = None) -> Codec:
    """Build a codec with a lexicon compiled from ``docs``. Defaults to `TOKENIZER_FILE` in ``$TOKENIZER_DIR``."""
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return compile_lexicon(docs, load_codec(docs.sparkSession, path))


def chat_transcripts(spark: SparkSession, source: str) -> DataFrame:
    """Render each conversation that is not a prefix of another as ChatML, with loss spans as ``start:end``."""
    spans = F.transform(
        "loss_spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return format_chats(read_table(spark, source, "conversations")).withColumn(
        "loss_spans", F.array_join(spans, ",")
    )


def token_digests(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, and digests of its token ids and of the decoded text."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    codec = build_codec(docs, tokenizer_file)
    return decode(encode(docs, codec).drop("text"), codec).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.col("ids").cast("array<string>"), " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's benchmark overlap: matched word and item counts, and the longest exact match."""
    return find_overlaps(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.col("item_ids"), ",").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
        "longest_start",
    )


def file_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return each file's licence, declared in the file or inherited from the nearest ancestor directory."""
    return scan_licenses(read_table(spark, source, "files"))


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex, and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, source, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secret count per rule, a digest of those spans, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    docs = read_table(spark, source, "documents").select("doc_id", "text")
    rule_spans = F.filter("secrets", lambda span: span["kind"] != CANDIDATE_RULE.kind)
    return find_secrets(docs, RandomnessModel.fit(build_training_samples(docs))).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(secrets, span -> span.kind = '{rule.kind}'))) AS n_{rule.kind}"
            )
            for rule in RULES
        ),
        _digest(format_spans(rule_spans), ",").alias("base_sha256"),
        F.array_join(format_spans(F.col("secrets")), ",").alias("spans"),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's predicted language and the model's confidence."""
    docs = read_table(spark, source, "documents")
    model = LanguageModel.fit(docs.filter(~is_held_out()))
    return identify_languages(docs.select("doc_id", is_held_out(), "text"), model).drop(
        "text"
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages = read_table(spark, source, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    evaluated = quality.apply_rules(
        docs,
        quality.order_rules(quality.RULES, quality.estimate_rules(docs)),
        QUALITY_METRICS,
    )
    # These two rules only use metrics that are available as columns here.
    base_failed = quality.TOO_SHORT.rejects(evaluated) | quality.REPETITIVE.rejects(
        evaluated
    )
    return evaluated.select(
        "doc_id", *QUALITY_METRICS, base_failed.alias("base_failed"), "kept"
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity probability, the prediction, and the labelled examples that support it."""
    docs = read_table(spark, source, "documents").select(
        "doc_id", is_held_out(), "text"
    )
    return score_toxicity(docs, train_toxicity_model(spark, source)).drop("text")


def _digest(parts: Column, separator: str) -> Column:
    return F.sha2(F.array_join(parts, separator), 256)
