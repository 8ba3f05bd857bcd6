"""Tests for conversation snapshot deduplication and chat rendering. All turns are synthetic."""

import random

import pytest

from creditloom.execution import create_local_dataframe
from creditloom.llm import jobs
from creditloom.llm.chat import ChatTemplate, format_chats
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_pandas, records

PLAIN_TEMPLATE = ChatTemplate(before_role="[", after_role="]", after_text=";")


def make_chat_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


@pytest.mark.parametrize("turns_per_part", [1000, 2])
def test_removes_duplicate_and_prefix_conversations(spark, turns_per_part):
    rng = random.Random(0)
    chats = [
        tuple((rng.choice("uuua"), rng.choice("xy")) for _ in range(rng.randint(1, 6)))
        for _ in range(300)
    ]
    rows = [
        (i, turn, *message)
        for i, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    rng.shuffle(rows)
    parts = to_pandas(
        format_chats(make_chat_df(spark, rows), PLAIN_TEMPLATE, turns_per_part)
    ).sort_values("part")
    actual = parts.groupby(["conv_id", "n_copies"])["text"].sum().to_dict()
    assert parts["n_turns"].max() <= turns_per_part
    assert actual == {
        (chats.index(chat), chats.count(chat)): "".join(
            f"[{role}]{text};" for role, text in chat
        )
        for chat in chats
        if not any(other[: len(chat)] == chat != other for other in chats)
    }


def test_trained_spans_cover_assistant_responses_and_end_marker(spark):
    messages = [
        ("user", "Hi \U0001f600"),
        ("assistant", "Hello"),
        ("user", "Bye"),
        ("assistant", ""),
    ]
    chat = format_chats(
        make_chat_df(spark, [(1, i, *message) for i, message in enumerate(messages)])
    ).first()
    assert chat.text.startswith(
        "<|im_start|>user\nHi \U0001f600<|im_end|>\n<|im_start|>assistant\n"
    )
    responses = [chat.text[start:end] for start, end in chat.trained_spans]
    assert responses == ["Hello<|im_end|>\n", "<|im_end|>\n"]


def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, 5, "u", "a")] * 2,
        (2, 0, "u", "a"),
        (2, 7, None, None),
        (3, 1, "u", "x" * 200_000),
        (3, None, "s", "first"),
        (4, 0, "ua", ""),
        (5, 0, "u", "tie"),
        (5, 0, "u", "other tie"),
        (6, 0, "u", "other tie"),
        (6, 0, "u", "tie"),
        (None, 0, "u", "stray"),
    ]
    chats_df = format_chats(
        with_conflicting_columns(make_chat_df(spark, rows)), PLAIN_TEMPLATE
    )
    *untied_rows, tied_row = records(
        chats_df.select("conv_id", "n_turns", "n_copies", "text")
    )
    assert untied_rows == [
        (2, 2, 1, "[u]a;[unknown];"),
        (3, 2, 1, f"[s]first;[u]{'x' * 200_000};"),
        (4, 1, 1, "[ua];"),
    ]
    assert tied_row[:3] == (5, 2, 2)
    assert format_chats(make_chat_df(spark, [])).isEmpty()


def test_job_accounts_for_every_turn(spark, small_data):
    chats = to_pandas(jobs.format_conversations(spark, small_data))
    turns_df = jobs.read_corpus_table(spark, small_data, "conversations")
    assert (chats["n_turns"] * chats["n_copies"]).sum() == turns_df.count()
