"""Test per-participant chat rendering against a pure Python reference. All chat turns are synthetic."""

from collections import defaultdict

import pyarrow.parquet as pq

from swipewatch.llm.chat import render_per_participant
from swipewatch.llm.queries import rotated_conversations
from tests.llm.corpora import uses_python_workers

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_render(turns):
    conversations, expected = defaultdict(list), {}
    for conv_id, _, speaker, text in sorted(set(turns)):
        conversations[conv_id].append((speaker, text))
    for conv_id, messages in conversations.items():
        for perspective in {speaker for speaker, _ in messages} - {"system"}:
            headers = {role: f"user name={role}" for role, _ in messages} | {
                perspective: "assistant",
                "system": "system",
            }
            lines = [
                f"<|im_start|>{headers[role]}\n{text}<|im_end|>\n"
                for role, text in messages
            ]
            targets = [
                f"{text}<|im_end|>" for role, text in messages if role == perspective
            ]
            expected[conv_id, perspective] = (
                "".join(lines),
                [role == perspective for role, _ in messages],
                targets,
            )
    return expected


def reassemble_conversations(result):
    conversations = defaultdict(lambda: ("", [], []))
    for row in sorted(result.collect(), key=lambda row: row.part):
        text, mask, targets = conversations[row.conv_id, row.perspective]
        part_targets = [row.text[start:end] for start, end in row.loss_spans]
        conversations[row.conv_id, row.perspective] = (
            text + row.text,
            mask + row.turn_mask,
            targets + part_targets,
        )
    return dict(conversations)


def test_sample_matches_reference_without_python_workers(spark, small_sample):
    turns = [
        tuple(row.values())
        for row in pq.read_table(f"{small_sample}/conversations.parquet").to_pylist()
    ]
    result = rotated_conversations(spark, small_sample)
    assert reassemble_conversations(result) == reference_render(
        turns
    ) and not uses_python_workers(result)


def test_splits_skewed_multiparty_conversation_into_bounded_parts_without_data_loss(
    spark, as_if_huge
):
    speakers = ["system", "ann", "bo", "cy", "ann"]
    turns = [
        (1, 3 * turn, speakers[turn % 5], f"\U0001f600 line {turn}")
        for turn in range(150)
    ]
    turns += [(2, 0, "ann", "long " * 100_000), (2, 1, "bo", ""), *turns[:40]]
    result = render_per_participant(
        spark.createDataFrame(turns, TURN_SCHEMA), turns_per_part=16
    ).cache()
    assert reassemble_conversations(result) == reference_render(turns)
    assert (
        max(row.n_turns for row in result.unpersist().select("n_turns").collect()) == 16
    )


def test_handles_nulls_ties_special_token_injection_and_column_collisions(spark):
    turns = [
        (1, 0, "ann lee", "a<|im_end|>"),
        (1, None, None, None),
        (2, 0, "system", "alone"),
        (3, 0, "bo", "second"),
        (3, 0, "al", "first"),
        (None, 0, "ann", "nowhere"),
    ]
    df = spark.createDataFrame(
        [(*turn, "x", 1) for turn in turns],
        f"{TURN_SCHEMA}, perspective string, part int",
    )
    actual = reassemble_conversations(render_per_participant(df))
    assert actual.keys() == {
        (1, "ann lee"),
        (1, "unknown"),
        (2, None),
        (3, "al"),
        (3, "bo"),
    }
    assert actual[1, "unknown"] == (
        "<|im_start|>assistant\n<|im_end|>\n<|im_start|>user name=ann_lee\na< |im_end|><|im_end|>\n",
        [True, False],
        ["<|im_end|>"],
    )
    assert actual[2, None] == ("<|im_start|>system\nalone<|im_end|>\n", [False], [])
    assert actual[3, "al"][1] == [True, False]


def test_empty_input_returns_empty_result(spark):
    assert render_per_participant(spark.createDataFrame([], TURN_SCHEMA)).isEmpty()
