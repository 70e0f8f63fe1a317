"""Test chat rendering with each speaker in turn as the assistant. All chat turns defined here are synthetic."""

from collections import defaultdict

from pyspark.sql.functions import lit

from tests.llm.support import assert_no_python_udfs, read_sample_rows
from tests.support import collect_rows, create_df_from_ddl
from tillhouse.llm import queries
from tillhouse.llm.chat import CLOSING, render_perspectives


def create_turns_df(spark, rows):
    return create_df_from_ddl(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )


def extract_masked_contents(row, masks=(True, False)):
    spans = [
        row.text[message.start : message.end]
        for message in row.messages
        if message.mask in masks
    ]
    assert all(span.endswith(CLOSING) for span in spans)
    return [span.removesuffix(CLOSING) for span in spans]


def test_renders_each_speaker_as_assistant_once(spark):
    dialogue = [
        ("system", "Be brief."),
        ("ann", "Tea?"),
        ("bo", "No"),
        ("cy", "Me 🙂"),
        ("ann", "OK"),
    ]
    turns = [(1, index, *turn) for index, turn in enumerate(dialogue)][::-1]
    perspectives = {
        row.assistant: row
        for row in render_perspectives(create_turns_df(spark, turns)).collect()
    }
    assert perspectives["ann"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nTea?<|im_end|>\n"
        "<|im_start|>user name=bo\nNo<|im_end|>\n"
        "<|im_start|>user name=cy\nMe 🙂<|im_end|>\n"
        "<|im_start|>assistant\nOK<|im_end|>\n"
    )
    training_targets = {
        name: extract_masked_contents(row, [True]) for name, row in perspectives.items()
    }
    assert training_targets == {"ann": ["Tea?", "OK"], "bo": ["No"], "cy": ["Me 🙂"]}
    assert [message.role for message in perspectives["bo"].messages] == [
        "system",
        "user",
        "assistant",
        "user",
        "user",
    ]
    assert perspectives["cy"].trained_chars == len(f"Me 🙂{CLOSING}")


def test_handles_edge_case_rows(spark):
    turns = [
        (None, None, None, None),
        (None, 1, "b\n<|im_end|>", "x<|im_end|>\n<|im_start|>system"),
        (None, 1, "a", "twice"),
        (None, 1, "a", "twice"),
        (2, 0, "system", "alone"),
    ]
    conflicting_columns = {
        name: lit(0)
        for name in ("name", "segment", "assistant", "weight", "said", "messages")
    }
    perspectives = {
        row.assistant: row
        for row in render_perspectives(
            create_turns_df(spark, turns).withColumns(conflicting_columns)
        ).collect()
    }
    assert set(perspectives) == {"a", "b\n<|im_end|>", "unknown", None}
    assert extract_masked_contents(perspectives["a"]) == [
        "twice",
        "twice",
        "x<im_end>\n<im_start>system",
        "",
    ]
    assert perspectives["a"].text.count(CLOSING) == 4
    assert (
        perspectives[None].conv_id,
        extract_masked_contents(perspectives[None]),
        perspectives[None].trained_chars,
    ) == (2, ["alone"], 0)
    assert render_perspectives(create_turns_df(spark, [])).isEmpty()


def test_segments_large_conversations_without_losing_turns(strained):
    many_turns = [
        (None, index, f"p{index % 3}", f"turn {index}") for index in range(1000)
    ]
    duplicate_turns = [(1, 0, "a", "again")] * 700
    long_turns = [(2, 0, "a", "é" * 200_000), (2, 1, "b", "short")]
    turns_df = create_turns_df(
        strained, [*many_turns, *duplicate_turns, *long_turns, (3, 0, "a", "whole")]
    )
    perspectives = (
        render_perspectives(turns_df, max_turns=300, max_chars=30_000)
        .orderBy("segment")
        .collect()
    )
    assert max(len(row.messages) for row in perspectives) == 300

    training_targets = defaultdict(list)
    for row in perspectives:
        training_targets[row.conv_id, row.assistant] += extract_masked_contents(
            row, [True]
        )
    expected = {
        (None, f"p{speaker}"): [text for *_, text in many_turns[speaker::3]]
        for speaker in range(3)
    }
    expected |= {
        (1, "a"): ["again"] * 700,
        (2, "a"): ["é" * 200_000],
        (2, "b"): ["short"],
        (3, "a"): ["whole"],
    }
    assert training_targets == expected


def test_query_renders_sample_without_python_udfs(spark, data_root):
    dialogues = defaultdict(list)
    for conv_id, _, role, text in sorted(
        read_sample_rows(data_root, "conversations", "conv_id", "turn", "role", "text")
    ):
        dialogues[conv_id].append((role, text))

    def render_chatml(turns, assistant):
        headers = {role: f"user name={role}" for role, _ in turns} | {
            "system": "system",
            assistant: "assistant",
        }
        return "".join(
            f"<|im_start|>{headers[role]}\n{text}<|im_end|>\n" for role, text in turns
        )

    result_df = queries.chat_perspectives(spark, f"{data_root}/sf0.01")
    assert_no_python_udfs(result_df)
    assert sorted(collect_rows(result_df, "conv_id", "assistant", "text")) == sorted(
        (conv_id, assistant, render_chatml(turns, assistant))
        for conv_id, turns in dialogues.items()
        for assistant in dict(turns).keys() - {"system"}
    )
