"""Find and redact credentials. Everything runs as row-level Spark expressions, with no shuffle.

Three regex rules match known secret formats. A `RandomnessModel` then scores every other long token
to catch keys in formats that the rules do not cover. Offsets count code points, end exclusive.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertrace.llm.expressions import let, prefix_scan
from tendertrace.llm.markov import RandomnessModel
from tendertrace.llm.tasks import sanitize_text


@dataclass(frozen=True)
class SecretRule:
    """A regex matched leftmost without overlap. Its value, the trailing ``group``, needs ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
CANDIDATE_RULE = SecretRule("random", r"[A-Za-z0-9+/_-]{16,}={0,2}")
SECRET_KINDS = [rule.kind for rule in (*RULES, CANDIDATE_RULE)]
# Minimum log2 odds, both in total and per character, to classify a candidate as random.
MIN_BITS, MIN_BITS_PER_CHARACTER = 16.0, 0.5
MASK = "[SECRET]"


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_bits: float = MIN_BITS,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace the ``secrets`` column, an array of spans with ``kind``, ``start`` and ``end``.

    A rule's span covers its full match, so an assignment's span starts at the name. Spans are sorted by start,
    with ties in `SECRET_KINDS` order. Spans of different kinds may overlap, but the model does not report a
    value that a rule already found. Null or empty text has no spans. Duplicate rows are preserved.
    """
    return docs.withColumn(
        "secrets",
        let(
            sanitize_text(text_col),
            lambda text: _find_secret_spans(text, model, min_bits, "match"),
        ),
    )


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_bits: float = MIN_BITS,
    text_col: str = "text",
) -> DataFrame:
    """Replace each secret with `MASK`, merging overlapping or adjacent spans.

    For assignments, only the value is redacted. All rows and other columns are preserved, and
    text without secrets, including null, is unchanged.
    """

    def redact(text: Column) -> Column:
        spans_expr = _find_secret_spans(text, model, min_bits, "value")
        return let(
            spans_expr,
            lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans)).otherwise(
                F.col(text_col)
            ),
        )

    return docs.withColumn(text_col, let(sanitize_text(text_col), redact))


def _find_secret_spans(
    text: Column, model: RandomnessModel, min_bits: float, span_field: str
) -> Column:
    """Return sorted secret spans. ``span_field`` selects what they cover: the full ``match`` or only the ``value``."""

    def is_random(match: Column) -> Column:
        threshold = F.greatest(
            F.lit(min_bits), F.length(match["value"]) * MIN_BITS_PER_CHARACTER
        )
        return model.bits(match["value"]) >= threshold

    def append_random_spans(matches_by_rule: Column) -> Column:
        random_spans = _pack_offsets(
            F.filter(_find_rule_matches(text, CANDIDATE_RULE), is_random), "value"
        )
        model_only_spans = F.array_except(
            random_spans, _pack_offsets(F.flatten(matches_by_rule), "value")
        )
        return F.array_append(
            F.transform(
                matches_by_rule, lambda matches: _pack_offsets(matches, span_field)
            ),
            model_only_spans,
        )

    def unpack_offsets(packed_spans: Column, rank: Column) -> Column:
        return F.transform(
            packed_spans,
            lambda packed: F.struct(
                F.shiftright(packed, 32).alias("start"),
                rank.alias("rank"),
                packed.bitwiseAND(2**32 - 1).alias("end"),
            ),
        )

    def label_span(span: Column) -> Column:
        return F.struct(
            F.lit(SECRET_KINDS)[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    spans_by_kind = let(
        F.array(*(_find_rule_matches(text, rule) for rule in RULES)),
        append_random_spans,
    )
    return F.transform(
        F.sort_array(F.flatten(F.transform(spans_by_kind, unpack_offsets))), label_span
    )


def _find_rule_matches(text: Column, rule: SecretRule) -> Column:
    """Return each secret's ``match``, ``value`` and ``end``. Spark gives no offsets, so sum match and gap lengths."""
    pattern = F.lit(rule.pattern)

    def attach_offsets(full_matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(full_matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, full_matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        values = (
            F.regexp_extract_all(text, pattern, rule.group)
            if rule.group
            else full_matches
        )
        match_structs = F.arrays_zip(full_matches, values, ends).cast(
            "array<struct<match:string, value:string, end:long>>"
        )
        return F.when(F.size(full_matches) > 0, match_structs).otherwise(F.array())

    matches = let(F.regexp_extract_all(text, pattern, 0), attach_offsets)
    return F.filter(matches, lambda match: F.length(match["value"]) >= rule.min_length)


def _pack_offsets(matches: Column, span_field: str) -> Column:
    """Pack the start and end of each match's ``span_field`` into one long, which Spark can compare by hashing."""
    return F.transform(
        matches,
        lambda match: F.shiftleft(match["end"] - F.length(match[span_field]), 32)
        + match["end"],
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each run of overlapping or adjacent spans with one mask, preserving the surrounding text."""
    running_max_ends = prefix_scan(spans["end"], F.greatest)
    next_starts = F.array_append(
        F.slice(spans["start"], 2, F.size(spans)), F.length(text).cast("long") + 1
    )

    # UTF-32 allows direct indexing by code point, whereas UTF-8 would be rescanned from the start for every span.
    def join_segments(utf32_text: Column) -> Column:
        def build_segment(start: Column, end: Column) -> Column:
            gap_bytes = F.substring(
                utf32_text, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return F.when(
                start < end,
                F.decode(
                    F.concat(F.encode(F.lit(MASK), "UTF-32"), gap_bytes), "UTF-32"
                ),
            )

        return F.array_join(
            F.zip_with(running_max_ends, next_starts, build_segment), ""
        )

    return F.concat(
        F.left(text, spans[0]["start"].cast("int")),
        let(F.encode(text, "UTF-32"), join_segments),
    )
