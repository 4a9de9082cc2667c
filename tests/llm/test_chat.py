import hashlib
import random

import pytest

from queixario.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
)
from tests.llm.samples import assert_no_python_udfs
from tests.support import assert_same_rows

# Synthetic message fragments that test escaping by injecting template delimiters.
FRAGMENTS = [
    *"<>[]/\\s \n$é😀",
    "</s>",
    "<s>[ROLE]",
    "[/ROLE]",
    "[MORE]",
    "[INST]",
    "<\\/s>",
    "<|end|>",
    "text",
]


def make_conversations_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.selectExpr("*", "0 AS part", "0 AS turns", "0 AS formatted")


def compute_digests(rows):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv_id in {row[0] for row in rows}:
        conv_rows = (row[1:] for row in rows if row[0] == conv_id)
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in conv_rows
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    # Synthetic conversation.
    rows = [
        (1, 30, "assistant", "😀"),
        (1, 7000, "assistant", "a</s>"),
        (1, 4, "user", "[INST]\\"),
    ]
    (row,) = format_conversations(make_conversations_df(spark, rows)).collect()
    assert (
        row.formatted
        == r"<s>[ROLE]user[/ROLE][\INST]\\</s><s>[ROLE]assistant[/ROLE]😀[MORE]a<\/s></s>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["😀", r"a<\/s>"]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|start|>", "<|text|>", "<|more|>", "<|end|>", ())],
)
def test_random_conversations_round_trip(strained, template, capsys):
    rng = random.Random(0)

    def sample_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8)))

    def sample_role():
        return rng.choice(["user", "assistant", "assistant", None, sample_text()])

    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(-3, 25)]),
            sample_role(),
            sample_text(),
        )
        for _ in range(500)
    ]
    rows += [
        *rows[:30],
        (70, 0, "assistant", None),
        (71, 0, "assistant", "long </s>" * 100_000),
    ]
    parts_df = format_conversations(
        make_conversations_df(strained, rows), template, turns_per_part=8
    )
    digests_df = compute_conversation_digests(parts_df, template)
    assert_same_rows(digests_df.drop("formatted_chars"), list(compute_digests(rows)))
    assert_no_python_udfs(digests_df, capsys)


def test_splits_large_conversation_into_bounded_parts(spark):
    rows = [
        (1, min(turn, 15_000), "assistant" if turn % 2 else "user", f"turn {turn}")
        for turn in range(20_000)
    ]
    parts_df = format_conversations(make_conversations_df(spark, rows))
    bounded_df = parts_df.filter("n_parts = 40 AND size(loss_spans) <= 512")
    assert sorted(row.part for row in bounded_df.collect()) == list(range(40))
    assert_same_rows(
        compute_conversation_digests(parts_df).drop("formatted_chars"),
        list(compute_digests(rows)),
    )


def test_empty_table(spark):
    assert compute_conversation_digests(
        format_conversations(make_conversations_df(spark, []))
    ).isEmpty()


@pytest.mark.parametrize(
    "markers",
    [{"joiner": "\n"}, {"joiner": "a\\b"}, {"joiner": "--"}, {"joiner": "[ROLE]"}],
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
