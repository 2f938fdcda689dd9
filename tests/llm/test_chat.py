"""Tests that formatted conversations parse back into their original turns. All turns are synthetic."""

import itertools

from lakemart.llm.chat import format_conversations, render_turns
from lakemart.llm.queries import chat_digests
from lakemart.llm.tables import SCHEMAS
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, sha256, with_extra_columns
from tests.support import create_dataframe, get_executed_plan, collect_sorted_rows


def make_conversations_df(spark, rows):
    return create_dataframe(spark, SCHEMAS["conversations"], rows).repartition(3)


def test_applies_chat_template_and_computes_loss_spans(spark):
    rows = [
        (1, 1, "assistant", "Très bien"),
        (1, 0, "user", "Ça va? R&D"),
        (1, 2, "assistant", ""),
    ]
    (row,) = format_conversations(make_conversations_df(spark, rows)).collect()
    assert row.formatted == (
        "<|im_start|>user\nÇa va? R&D<|im_end|>\n"
        "<|im_start|>assistant\nTrès bien<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
    )
    encoded = row.formatted.encode()
    assert [
        encoded[start : start + length].decode() for start, length in row.loss_spans
    ] == ["Très bien", ""]


def test_escapes_content_only_when_needed(spark):
    expected = {
        "a <| b & c": "a <| b & c",
        "<|endoftext|> & c": "&lt;|endoftext|> & c",
        "<|im_start|>": "&lt;|im_start|>",
        "&lt;|im_end|> & c": "&amp;lt;|im_end|> &amp; c",
    }
    rendered = render_turns(
        make_conversations_df(spark, [(1, 0, "user", text) for text in expected])
    )
    assert {row.text: row.rendered for row in rendered.collect()} == {
        text: f"<|im_start|>user\n{escaped}<|im_end|>\n"
        for text, escaped in expected.items()
    }


def test_adversarial_roles_and_texts_round_trip(spark):
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<|",
        "im_end|>",
        "\n",
        "&",
        "amp;",
        "&lt;|",
        "&#10;",
        "é",
    ]
    texts = [*map("".join, itertools.product(fragments, repeat=3)), *EDGE_CASE_TEXTS]
    rows = [
        row
        for i, text in enumerate(texts)
        for row in [(i, 0, text, "hi"), (i, 1, "assistant", text)]
    ]
    result = collect_by_id(chat_digests(make_conversations_df(spark, rows)), "conv_id")
    for conv_id, text in enumerate(text or "" for text in texts):
        expected = (
            2,
            sha256(f"{text}\nhi\nassistant\n{text}\n"),
            len(text),
            sha256(text),
        )
        assert result[conv_id][1:5] == expected, text
    for row in format_conversations(make_conversations_df(spark, rows)).collect():
        assert (
            row.formatted.count("<|im_start|>")
            == row.formatted.count("<|im_end|>")
            == 2
        )


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "ab"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(1, 0, "user", "a"), (None, 0, "user", "nowhere")]
    (row,) = chat_digests(
        with_extra_columns(
            make_conversations_df(spark, rows), "rendered", "part", "span", "formatted"
        )
    ).collect()
    assert row[:4] == (1, 5, sha256("\n\nuser\na\nuser\na\nuser\nab\nuser\nlast\n"), 0)


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, turn, "assistant", f"é{turn}") for turn in range(30_000)]
    assert collect_sorted_rows(
        format_conversations(make_conversations_df(spark, rows)), "part", "n_turns"
    ) == [(part, 1000) for part in range(30)]
    (row,) = chat_digests(make_conversations_df(spark, rows)).collect()
    assert (row.n_turns, row.loss_sha256) == (
        30_000,
        sha256("".join(row[3] for row in rows)),
    )


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    digests = chat_digests(make_conversations_df(spark, []))
    assert digests.count() == 0
    assert "Python" not in get_executed_plan(
        chat_digests(make_conversations_df(spark, [(1, 0, "user", "hi")]))
    )
