"""Tests for quotation linking and reply threading. All messages are synthetic."""

import random
import textwrap

import pandas as pd
import pytest

from groundtime.llm import jobs
from groundtime.llm.quotations import format_chats, thread_messages
from groundtime.session import create_small_dataframe
from tests.helpers import assert_rows, write_rows
from tests.llm.texts import generate_prose

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def quote(text):
    return textwrap.indent(text, "> ", lambda line: True)


def test_nested_rewrapped_and_partial_quotations_link_to_source_messages(spark):
    code = "Try:\n```\n>>> print('Which port should I use?')\n```"
    texts = [
        "Which port should I use? The manual names two of them.",
        "> Which port should I use?\n\nTake the lower one.",
        "On Monday, Kim wrote:\r\n> the MANUAL names\r\n> two of them\r\n\r\nThat manual is outdated.",
        "> > Which port should I use? The manual names two of them.\n> Take the lower one.\n"
        + "Thanks,\n> unknown words here\nit works.",
        ">> That manual is outdated.\n> Somebody we never heard from.\nSo it is.",
        code,
        "> Words that are only written later.",
        "Words that are only written later.",
    ]
    messages = create_small_dataframe(
        spark,
        [(1, turn, "user", text) for turn, text in enumerate(texts)],
        MESSAGES_SCHEMA,
    )
    assert_rows(
        thread_messages(messages).select(
            "position", "turn", "reply_to", "quote_level", "text"
        ),
        [
            (0, 0, None, None, texts[0]),
            (1, 1, 0, 1, "Take the lower one."),
            (2, 3, 1, 1, "Thanks,\nit works."),
            (3, 2, 0, 1, "That manual is outdated."),
            (4, 4, 2, 2, "So it is."),
            (5, 5, 4, None, code),
            (6, 6, 5, None, ""),
            (7, 7, 6, None, texts[7]),
        ],
    )


@pytest.mark.parametrize("row_messages", [2, 60], ids=["across tasks", "within rows"])
def test_random_reply_trees_are_ordered_depth_first(spark, row_messages):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, size in enumerate([1, 2, 9, 60]):
        parents = [
            None,
            *(
                rng.choice([0, turn - 1, rng.randrange(turn)])
                for turn in range(1, size)
            ),
        ]
        bodies, texts = [generate_prose(15, turn) for turn in range(size)], []
        for turn, parent in enumerate(parents):
            texts.append(
                bodies[turn]
                if parent is None
                else f"{quote(texts[parent])}\n\n{bodies[turn]}"
            )
        rows += [(conv_id, turn, "user", text) for turn, text in enumerate(texts)]
        stack, order = [0], []
        while stack:
            order.append(turn := stack.pop())
            stack += [
                reply for reply in reversed(range(size)) if parents[reply] == turn
            ]
        expected += [
            (conv_id, position, turn, parents[turn], bodies[turn])
            for position, turn in enumerate(order)
        ]
    rng.shuffle(rows)
    threaded = thread_messages(
        create_small_dataframe(spark, rows, MESSAGES_SCHEMA), row_messages=row_messages
    )
    assert_rows(threaded.drop("role", "quote_level"), expected)


@pytest.mark.parametrize("row_messages", [0, 3], ids=["across tasks", "within rows"])
def test_handles_edge_case_rows_and_splits_long_conversations(spark, row_messages):
    long_text = generate_prose(50_000, "long")
    rows = [
        (None, 5, "user", long_text),
        (None, None, None, f"{quote(long_text)}\nLast."),
        (None, 7, "assistant", None),
    ]
    rows += [
        (1, 0, "user", "Hi"),
        (1, 0, "user", "Hi"),
        (2, 0, "user", "Same turn"),
        (2, 0, "user", ""),
    ]
    messages = create_small_dataframe(spark, rows, MESSAGES_SCHEMA).selectExpr(
        "*", "1 AS position", "2 AS lines"
    )
    chats = format_chats(
        thread_messages(messages, row_messages=row_messages),
        template="%s: %s|",
        part_messages=2,
    )
    assert_rows(
        chats.select("conv_id", "part", "turns.reply_to", "text"),
        [
            (None, 0, (None, 5), f"user: {long_text}|"),
            (None, 1, (5,), "unknown: Last.|"),
            (1, 0, (None,), "user: Hi|"),
            (2, 0, (None, 0), "user: Same turn|"),
        ],
    )


def test_short_quotation_links_to_source_message(spark):
    texts = ["Why not?", "It costs too much.", "> Why not?\nIt would take a year."]
    messages = create_small_dataframe(
        spark,
        [(1, turn, "user", text) for turn, text in enumerate(texts)],
        MESSAGES_SCHEMA,
    )
    links = thread_messages(messages).select("turn", "reply_to", "quote_level")
    assert_rows(links, [(0, None, None), (1, 0, None), (2, 0, 1)])


def test_job_links_and_strips_injected_quotations(spark, tiny_tables, tmp_path):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, chat in pd.read_parquet(
        f"{tiny_tables}/conversations.parquet"
    ).groupby("conv_id"):
        texts = []
        for turn, role, body in sorted(
            zip(chat.turn, chat.role, chat.text, strict=True)
        ):
            parent = rng.randrange(turn) if turn else None
            texts.append(
                body
                if parent is None
                else f"Earlier, somebody wrote:\n{quote(texts[parent])}\n\n{body}"
            )
            rows.append(
                {"conv_id": conv_id, "turn": turn, "role": role, "text": texts[-1]}
            )
            expected.append((conv_id, turn, parent, f"<|{role}|>\n{body}<|end|>\n"))
    write_rows(tmp_path / "conversations.parquet", rows, MESSAGES_SCHEMA)
    chats = jobs.threaded_chats(spark, str(tmp_path), part_messages=1)
    assert_rows(
        chats.selectExpr("conv_id", "turns[0].turn", "turns[0].reply_to", "text"),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        format_chats(
            thread_messages(create_small_dataframe(spark, [], MESSAGES_SCHEMA))
        ).count()
        == 0
    )


def test_job_preserves_conversations_without_quotations(spark, tiny_tables):
    messages = pd.read_parquet(f"{tiny_tables}/conversations.parquet").sort_values(
        "turn"
    )
    lines = "<|" + messages.role + "|>\n" + messages.text + "<|end|>\n"
    assert_rows(
        jobs.threaded_chats(spark, tiny_tables).select("conv_id", "text"),
        lines.groupby(messages.conv_id).sum().items(),
    )
