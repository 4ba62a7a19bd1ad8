"""Test chat template round trips and check attachments against hand-computed values, using synthetic conversations."""

import random
import re

from pyspark.sql.functions import col

from tests.comparing import get_query_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    table,
    with_conflicting_columns,
)
from timepoint.llm.chat import (
    CONTROL_STRINGS,
    PART_SCHEMA,
    format_conversations,
    extract_loss_text,
    parse_turns,
)

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MULTIMODAL_TURN_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<{PART_SCHEMA}>"
)


def parse_formatted_conversations(formatted):
    text = col("text")
    return formatted.withColumns(
        {"turns": parse_turns(text), "loss": extract_loss_text(text, col("loss_spans"))}
    )


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        *"&#<[/\n🚌\\x",
        "&#60;",
        "&#38;",
        "s>",
        "INST]",
        "$1",
    ]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(400)
    ]
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000, *adversarial_texts]
    roles = ["user", "assistant", "assistant", "system", "tool", "[/ROLE]<", None]
    rows = [(i % 40, i // 40, rng.choice(roles), text) for i, text in enumerate(texts)]
    formatted = format_conversations(
        with_conflicting_columns(table(spark, rows, TURN_SCHEMA))
    )
    assert not re.search("Python|Pandas|InArrow", get_query_plan(formatted))
    for conv_id, row in collect_by_id(
        parse_formatted_conversations(formatted), "conv_id"
    ).items():
        turns = [
            {"role": role or "", "text": text or ""}
            for key, _, role, text in rows
            if key == conv_id
        ]
        assert row["turns"] == turns
        assert row["loss"] == "".join(
            turn["text"] for turn in turns if turn["role"] == "assistant"
        )
        assert row["text"].count("</s>") == 1 and row["text"].count("[INST]") == sum(
            t["role"] == "user" for t in turns
        )


def test_multimodal_parts_render_as_ordered_placeholders(spark):
    question = [
        {"type": "text", "text": "é <"},
        {"type": "text", "text": "/s> [IMG]"},
        {"type": "image", "uri": "a.png", "width": 33, "height": 16},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        None,
    ]
    answer = [
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "image"},
        {"type": "other", "text": "ok"},
    ]
    turns = table(
        spark,
        [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)],
        MULTIMODAL_TURN_SCHEMA,
    )
    (row,) = format_conversations(turns, col("parts")).collect()
    assert (
        row.text
        == "<s>[INST]é &#60;/s> &#91;IMG][IMG][AUDIO][/INST][RESP][DOC][IMG]ok[/RESP][INST][/INST]</s>"
    )
    assert [tuple(attachment) for attachment in row.attachments] == [
        ("image", "a.png", 3, 29),
        ("audio", "b.wav", 38, 34),
        ("document", "c.pdf", 512, 54),
        ("image", None, 1, 59),
    ]
    assert row.attachment_tokens == 554 and [
        tuple(span) for span in row.loss_spans
    ] == [(54, 66)]


def test_turn_order_is_deterministic_with_ties_nulls_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 1, "assistant", "z")] * 2
    (row,) = parse_formatted_conversations(
        format_conversations(table(spark, rows, TURN_SCHEMA))
    ).collect()
    assert [turn.text for turn in row.turns] == [
        "z",
        "z",
        "a",
        "b",
        "last",
    ] and row.loss == "zz"
    assert format_conversations(table(spark, [], TURN_SCHEMA)).isEmpty()


def test_splits_long_conversation_into_segments(spark):
    turns = table(
        spark, [(1, turn, "user", str(turn)) for turn in range(25)], TURN_SCHEMA
    )
    segments = (
        parse_formatted_conversations(format_conversations(turns, turns_per_segment=10))
        .orderBy("segment")
        .collect()
    )
    assert [len(row.turns) for row in segments] == [10, 10, 5]
    assert [int(turn.text) for row in segments for turn in row.turns] == list(range(25))


def test_segmentation_preserves_order_with_many_ties_and_duplicates(spark):
    rows = [
        (None, 0, "user", "first"),
        *[(None, 1, "user", "copy")] * 95,
        (None, 3, "user", "last"),
    ]
    rows += [
        (7, 0, "user", "x"),
        *[(None, 2, "assistant", f"tie {i}") for i in range(100)],
    ]
    formatted = parse_formatted_conversations(
        format_conversations(table(spark, rows, TURN_SCHEMA), turns_per_segment=10)
    )
    *skewed_segments, other = formatted.orderBy("conv_id", "segment").collect()
    texts = [turn.text for row in skewed_segments for turn in row.turns]
    assert [text.split()[0] for text in texts] == [
        "first",
        *["copy"] * 95,
        *["tie"] * 100,
        "last",
    ]
    assert (
        len(set(texts)) == 103
        and max(len(row.turns) for row in skewed_segments) <= 20
        and len(other.turns) == 1
    )
