"""Filter out low-quality texts with a cascade of rules, ordered by rejections per unit cost.

A text is kept if no rule rejects it, so rule order affects only the cost. Evaluating rules in
descending order of rejections per unit cost is optimal if they are independent (Hellerstein
and Stonebraker, 1993). Rejection rate and cost are both estimated on a sample.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tendertrace.llm.sampling import sample_texts
from tendertrace.llm.tasks import prepare_session, sanitize_text, with_computed_columns
from tendertrace.llm.text_profile import Profile


@dataclass(frozen=True)
class QualityRule:
    """A named quality filter. ``rejects`` returns a boolean mask of the texts in a profile that fail it."""

    name: str
    rejects: Callable[[Profile], np.ndarray]


TOO_SHORT = QualityRule("too_short", lambda profile: profile.n_words < 50)
REPETITIVE = QualityRule(
    "repetitive", lambda profile: 100 * profile.n_repeat_words > 50 * profile.n_words
)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule(
        "repeated_lines", lambda profile: 2 * profile.n_dup_lines > profile.n_lines
    ),
    QualityRule("symbols", lambda profile: 10 * profile.n_symbols > profile.n_words),
    QualityRule(
        "exclamations", lambda profile: 4 * profile.n_exclamations > profile.n_words
    ),
    QualityRule(
        "capitals", lambda profile: 2 * profile.n_capitals > profile.word_chars
    ),
    QualityRule(
        "few_letters", lambda profile: 10 * profile.n_letters < 6 * profile.word_chars
    ),
    QualityRule(
        "word_length",
        lambda profile: (profile.word_chars < 2 * profile.n_words)
        | (profile.word_chars > 15 * profile.n_words),
    ),
)


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    max_docs: int = 2000,
    max_chars: int = 8_000_000,
    text_column: str = "text",
) -> DataFrame:
    """Benchmark each ``rule`` alone on a bounded sample, returning ``n_tried``, ``n_rejected`` and CPU ``seconds``."""

    def benchmark_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rule in rules:
                # Warm up so that one-time lookup table construction is excluded from the per-text cost.
                rule.rejects(Profile(batch[0][:0]))
                start_time = time.thread_time()
                n_rejected = rule.rejects(Profile(batch[0])).sum()
                seconds = time.thread_time() - start_time
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "rule": rule.name,
                            "n_tried": len(batch),
                            "n_rejected": n_rejected,
                            "seconds": seconds,
                        }
                    ]
                )

    prepare_session(docs.sparkSession)
    sample = sample_texts(
        docs.select(sanitize_text(text_column).alias("text")), max_docs, max_chars
    )
    batch_stats = sample.mapInArrow(
        benchmark_rules, "rule string, n_tried long, n_rejected long, seconds double"
    )
    return batch_stats.groupBy("rule").sum().toDF(*batch_stats.columns)


def order_rules(
    rules: Sequence[QualityRule], estimates: DataFrame
) -> list[QualityRule]:
    """Sort rules by rejections per second, descending. Ties and rules without an estimate keep their relative order."""
    rates = {
        row["rule"]: row["n_rejected"] / max(row["seconds"], 1e-9)
        for row in estimates.collect()
    }
    return sorted(rules, key=lambda rule: -rates.get(rule.name, 0))


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    metrics: Sequence[str] = (),
    text_column: str = "text",
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the first rule that failed, or null) and the requested `Profile` metrics.

    ``metrics`` are computed for every text; other metrics only for texts that reach a rule that needs them.
    Existing columns with the same names are replaced. Null text is treated as empty, and duplicate rows are preserved.
    """

    def evaluate_rules(texts: pa.Array) -> list:
        profile = Profile(texts)
        metric_values = [getattr(profile, name) for name in metrics]
        first_failed_rule = np.full(len(texts), len(rules))
        passing_indices = np.arange(len(texts))
        for rule_index, rule in enumerate(rules):
            if (rejected := rule.rejects(profile)).any():
                first_failed_rule[passing_indices[rejected]] = rule_index
                passing_indices, profile = passing_indices[~rejected], profile.only(
                    ~rejected
                )
        rule_names = pa.array([*(rule.name for rule in rules), None], pa.string())
        return [
            *metric_values,
            rule_names.take(first_failed_rule),
            first_failed_rule == len(rules),
        ]

    schema = ", ".join(
        [*(f"{name} long" for name in metrics), "rejected_by string", "kept boolean"]
    )
    return with_computed_columns(docs, text_column, schema, evaluate_rules)
