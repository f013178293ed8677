"""Tests for chat formatting. All chat turns are synthetic."""

import random

import pytest

from tendertrace.llm.chat import ChatTemplate, format_chats
from tendertrace.llm.jobs import chat_transcripts
from tendertrace.llm.statements import CHAT_TRANSCRIPTS_SQL
from tests.comparing import assert_matches_sql
from tests.llm.corpus import collect_multiset, make_df, with_clashing_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def make_turns_df(spark, conversations: dict[int, list[str]]):
    roles = ("user", "assistant")
    rows = [
        (conv_id, n, roles[n % 2], text)
        for conv_id, texts in conversations.items()
        for n, text in enumerate(texts)
    ]
    return make_df(spark, rows[::-1], TURN_SCHEMA)


def test_removes_duplicate_and_prefix_conversations(spark):
    conversations = {
        1: ["hi"],
        2: ["hi", "yes"],
        3: ["hi", "yes", "bye"],
        4: ["hi", "no"],
        5: ["hi", "no"],
        6: ["h"],
        7: ["yes", "hi"],
    }
    chats_df = format_chats(make_turns_df(spark, conversations))
    assert set(collect_multiset(chats_df.select("conv_id", "n_turns", "n_copies"))) == {
        (3, 3, 1),
        (4, 2, 2),
        (6, 1, 1),
        (7, 2, 1),
    }
    assert chats_df.filter("conv_id = 4").first()["text"] == (
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"
    )


@pytest.mark.parametrize("part_turns", [2, 100])
def test_prefix_deduplication_matches_brute_force(spark, part_turns):
    rng = random.Random(0)
    conversations = {
        conv_id: rng.choices("ab", k=rng.randint(1, 7)) for conv_id in range(300)
    }
    expected_ids = {
        min(conv_id for conv_id in conversations if conversations[conv_id] == texts)
        for texts in conversations.values()
        if not any(
            len(other) > len(texts) and other[: len(texts)] == texts
            for other in conversations.values()
        )
    }
    chats_df = format_chats(make_turns_df(spark, conversations), part_turns=part_turns)
    assert collect_multiset(chats_df.filter("part = 0").select("conv_id")) == {
        (conv_id,): 1 for conv_id in expected_ids
    }


def test_splits_long_conversation_into_parts(spark):
    turns_df = make_turns_df(spark, {1: list("abcde"), 2: list("abcd")})
    parts = (
        format_chats(turns_df.union(turns_df), ChatTemplate("", "=", " "), part_turns=2)
        .orderBy("part")
        .collect()
    )
    assert [tuple(row[:5]) for row in parts] == [
        (1, 0, 5, 1, "user=a assistant=b "),
        (1, 1, 5, 1, "user=c assistant=d "),
        (1, 2, 5, 1, "user=e "),
    ]


def test_loss_spans_cover_assistant_turns_in_long_conversation(spark):
    texts = [f"\U0001f600 turn {n}" for n in range(700)] + ["z" * 200_000, ""]
    [chat] = format_chats(
        make_turns_df(spark, {1: texts}), ChatTemplate("[", "] ", "¶")
    ).collect()
    assert [chat["text"][start:end] for start, end in chat["loss_spans"]] == [
        f"{text}¶" for text in texts[1::2]
    ]


def test_handles_nulls_ties_duplicates_and_column_collisions(spark):
    rows = [
        (None, 0, "user", "lost"),
        (1, None, "user", "last"),
        (1, 5, "assistant", None),
        (1, 5, "user", "tied"),
        (1, 5, "user", "tied"),
        (1, 2, None, "first"),
        (2, 40, None, "first"),
    ]
    chats_df = format_chats(
        with_clashing_columns(make_df(spark, rows, TURN_SCHEMA)),
        ChatTemplate("", ":", ";"),
    )
    assert collect_multiset(chats_df.select("conv_id", "n_turns", "text")) == {
        (1, 4, "unknown:first;user:tied;assistant:;user:last;"): 1
    }


def test_handles_empty_input(spark):
    assert format_chats(make_df(spark, [], TURN_SCHEMA)).collect() == []


def test_job_matches_sql_on_sample_data(spark, sample_tables):
    assert_matches_sql(
        chat_transcripts(spark, str(sample_tables)), CHAT_TRANSCRIPTS_SQL, sample_tables
    )
