"""Round-trip tests for chat formatting. All conversations are synthetic."""

import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from millwright.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    compute_conversation_digests,
)
from tests.compare import assert_rows
from tests.llm.corpus import generate_text, with_conflicting_columns


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def reference_digests(rows):
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


def test_formats_conversation_with_markers_escaping_and_loss_mask(spark):
    formatted = format_conversations(
        make_turns_df(
            spark, [(1, 1, "assistant", "a\\</s>"), (1, 0, "user", "😀[INST]")]
        )
    )
    expected_text = (
        r"<|role|>user<|text|>😀[\INST]</s><|role|>assistant<|text|>a\\<\/s></s>"
    )
    assert [tuple(row) for row in formatted.collect()] == [
        (1, 0, 0, True, expected_text, [(57, 65)])
    ]


@pytest.mark.usefixtures("tiny_batches")
@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, ChatTemplate("«turn ", "\n¶", "«end»", ())]
)
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = Random(0)
    fragments = [
        *template.controls,
        *"\\<>[]|/s\n«¶é😀",
        "\\\\",
        "</",
        "role|>",
        "turn ",
    ]
    rows = [
        (
            rng.choice([None, *range(-1, 12)]),
            rng.choice([None, *range(-3, 9)]),
            rng.choice(
                ["user", "assistant", "assistant", "", None, "\\", template.text_start]
            ),
            rng.choice(
                [None, *["".join(rng.choices(fragments, k=rng.randrange(8)))] * 9]
            ),
        )
        for _ in range(600)
    ]
    rows += [*rows[:20], (99, 0, "assistant", generate_text(0, 50_000))]
    formatted = format_conversations(make_turns_df(spark, rows), template, part_turns=4)
    assert_rows(
        compute_conversation_digests(formatted, template).drop("formatted_chars"),
        reference_digests(rows),
    )
    texts = [row.text for row in formatted.collect()]
    assert max(text.count(template.turn_end) for text in texts) == 4
    control_counts = ["".join(texts).count(control) for control in template.controls]
    assert control_counts == [len(rows)] * 3 + [0] * len(template.reserved)


@pytest.mark.usefixtures("unmerged_tasks")
def test_long_conversation_is_split_across_partitions_with_one_text_shuffle(
    spark, plan_of
):
    formatted = format_conversations(
        make_turns_df(spark, [(1, turn, "user", "hello") for turn in range(6400)])
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", plan_of(formatted, "formatted")
    )
    shuffled_columns = [re.findall(r"(\w+)#", columns) for columns in exchange_inputs]
    assert shuffled_columns == [
        ["conv_id"],
        ["conv_id", "block", "turn", "role", "text", "is_turn"],
    ]
    partition_counts = formatted.groupBy(spark_partition_id()).count().collect()
    assert max(count for _, count in partition_counts) < 25


@pytest.mark.usefixtures("at_scale", "unmerged_tasks")
@pytest.mark.parametrize(("conv_id", "turn", "texts"), [(1, 0, 1), (None, None, 50)])
def test_conversation_with_duplicate_turn_numbers_is_split_across_partitions(
    spark, conv_id, turn, texts
):
    rows = [(conv_id, turn, "assistant", str(i % texts)) for i in range(6400)]
    rows += [(conv_id, 100, "user", "later"), (2, 0, "user", "hello")]
    formatted = format_conversations(make_turns_df(spark, rows))
    partition_counts = formatted.groupBy(spark_partition_id()).count().collect()
    assert max(count for _, count in partition_counts) < 25
    assert_rows(
        compute_conversation_digests(formatted).drop("formatted_chars"),
        reference_digests(rows),
    )


def test_is_whole_is_set_only_for_unsplit_conversations(spark):
    turns_by_conv_id = {
        1: [0, 1],
        2: [1],
        3: [0, 2],
        4: [0, 0, 1],
        5: [0, None],
        6: [-1, 0],
        7: [0, 900],
        None: [1, 2],
    }
    rows = [
        (conv_id, turn, "user", "hello")
        for conv_id, turns in turns_by_conv_id.items()
        for turn in turns
    ]
    formatted = format_conversations(make_turns_df(spark, rows), part_turns=2)
    assert_rows(formatted.where("is_whole").select("conv_id"), [(1,), (2,)])
    assert_rows(
        compute_conversation_digests(formatted).drop("formatted_chars"),
        reference_digests(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_conversation_digests(
            format_conversations(make_turns_df(spark, []))
        ).collect()
        == []
    )


@pytest.mark.parametrize("reserved", ["x", "a\\b", "aba", "s>", "role"])
def test_rejects_unescapable_control_strings(reserved):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(reserved=(reserved,))
