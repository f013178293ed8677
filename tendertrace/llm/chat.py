"""Deduplicate logged conversations and render them for training.

Chat logs often store a snapshot of the whole conversation after every turn. Training on all the
snapshots would repeat early turns many times, so conversations that are a prefix of another are dropped.

Input rows have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
Rows with a null ``conv_id`` are dropped. A null role becomes ``unknown`` and a null text becomes
empty. Duplicate rows count once. Turn numbers are only used for ordering: nulls sort last, and
ties are broken by role (system, user, assistant, others) and then by a digest of the content.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendertrace.execution import pin_as_table
from tendertrace.llm.expressions import let, prefix_scan
from tendertrace.llm.tasks import sanitize_text, with_struct_fields
from tendertrace.operators.ranking import number_rows

ROLE_ORDER = ("system", "user", "assistant")
TURNS_PER_CHUNK = 10_000
PREFIX_KEY_COLUMNS = ["n_turns", "hash_1", "hash_2"]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters placed before a turn's role, between role and text, and after the text. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    middle: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Render each conversation that is not a proper prefix of another as ``text`` with ``loss_spans``.

    Identical conversations are deduplicated to the smallest ``conv_id`` and counted in ``n_copies``; branches
    that diverge after a common prefix are all kept. Each is one row, ``part`` 0, unless ``n_turns`` exceeds
    ``part_turns``: then it is split into several parts, so that no task holds all of a huge conversation.
    ``loss_spans`` locates the trained role's messages in ``text``, closing delimiter included, as
    end-exclusive code point offsets.
    """
    messages = _normalize_messages(turns)
    numbered_turns = number_rows(
        messages.select("conv_id", "place").distinct(), ["conv_id"], ["place"]
    )
    numbered_turns = pin_as_table(
        numbered_turns.selectExpr("*", f"(position - 1) DIV {part_turns} AS part")
    )
    deduplicated = _drop_prefix_conversations(_prefix_hashes(numbered_turns))
    parts = deduplicated.selectExpr(
        "*", f"explode(sequence(0L, (n_turns - 1) DIV {part_turns})) AS part"
    )

    overflow_turns = pin_as_table(numbered_turns.filter("part > 0").drop("position"))
    messages_with_part = messages.join(
        overflow_turns, ["conv_id", "place"], "left"
    ).fillna(0, "part")
    # The aggregation and the join share one shuffle of the texts.
    grouped = messages_with_part.groupBy("conv_id", "part").agg(
        F.collect_set(F.struct("place", "role", "text")).alias("messages")
    )
    rendered = let(
        F.sort_array("messages"),
        lambda sorted_messages: _render_messages(sorted_messages, template),
    )
    return with_struct_fields(grouped.join(parts, ["conv_id", "part"]), rendered).drop(
        "messages"
    )


def _drop_prefix_conversations(prefixes: DataFrame) -> DataFrame:
    """Drop duplicates and proper prefixes. Both join sides have one row per hash, so common prefixes cause no skew."""
    proper_prefixes = (
        prefixes.filter("NOT is_whole").select(*PREFIX_KEY_COLUMNS).distinct()
    )
    return (
        prefixes.filter("is_whole")
        .groupBy(*PREFIX_KEY_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
        .join(proper_prefixes, PREFIX_KEY_COLUMNS, "left_anti")
        .select("conv_id", "n_turns", "n_copies")
    )


def _normalize_messages(turns: DataFrame) -> DataFrame:
    role = F.coalesce(F.col("role").cast("string"), F.lit("unknown"))
    cleaned = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", role.alias("role"), sanitize_text("text").alias("text")
    )
    role_rank = F.nullifzero(F.array_position(F.lit(list(ROLE_ORDER)), F.col("role")))
    sort_key = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce(role_rank, F.lit(len(ROLE_ORDER) + 1)).alias("speaker"),
        F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text"))).alias(
            "digest"
        ),
    )
    return cleaned.select("conv_id", sort_key.alias("place"), "role", "text")


def _prefix_hashes(numbered_turns: DataFrame) -> DataFrame:
    """Compute and materialise a 128-bit hash of every conversation prefix. Only digests are shuffled.

    This is a rolling hash: the previous value XOR a hash of the turn's position and content. Each
    part can therefore be hashed independently, then combined with the XOR of the preceding parts.
    """
    turn_hashes = {
        name: F.xxhash64(F.lit(name), "position", "place.digest")
        for name in PREFIX_KEY_COLUMNS[1:]
    }
    conv_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_hashes = (
        numbered_turns.groupBy("conv_id", "part")
        .agg(
            F.max("position").alias("end"),
            *(
                F.bit_xor(turn_hash).alias(name)
                for name, turn_hash in turn_hashes.items()
            ),
        )
        .withColumns(
            {
                name: F.bit_xor(name).over(conv_window).bitwiseXOR(F.col(name))
                for name in turn_hashes
            }
        )
        .withColumn("is_last", F.lead("part").over(conv_window).isNull())
    )
    part_window = Window.partitionBy("conv_id", "part").orderBy("position")
    rolling_hashes = (
        F.bit_xor(turn_hash).over(part_window).bitwiseXOR(F.col(name)).alias(name)
        for name, turn_hash in turn_hashes.items()
    )
    prefix_cols = F.expr("position AS n_turns"), F.expr(
        "is_last AND position = end AS is_whole"
    )
    return pin_as_table(
        numbered_turns.join(preceding_hashes, ["conv_id", "part"]).select(
            "conv_id", *prefix_cols, *rolling_hashes
        )
    )


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    def render_message(message: Column) -> Column:
        parts = (
            F.lit(template.opening),
            message["role"],
            F.lit(template.middle),
            message["text"],
        )
        return F.concat(*parts, F.lit(template.closing))

    def build_loss_span(message: Column, end: Column) -> Column:
        start = end - F.length(message["text"]) - len(template.closing)
        return F.when(
            message["role"] == template.trained_role,
            F.struct(start.alias("start"), end.alias("end")),
        )

    def build_transcript(rendered: Column) -> Column:
        ends = prefix_scan(F.transform(rendered, lambda text: F.length(text)))
        spans = F.filter(
            F.zip_with(messages, ends, build_loss_span), lambda span: span.isNotNull()
        )
        return F.struct(
            F.array_join(rendered, "").alias("text"), spans.alias("loss_spans")
        )

    return let(F.transform(messages, render_message), build_transcript)
