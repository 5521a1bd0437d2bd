"""Test chat formatting with handwritten expected output and round-trip parsing."""

import random

import pytest

from hirelake.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import create_df, settings, collect_sorted_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 1, "assistant", "é</s>\\"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        *[(None, 0, "assistant", None)] * 2,
        (None, 1, None, "x"),
    ]
    turns = create_df(
        spark,
        [(*row, "p", 3) for row in rows],
        f"{TURNS_SCHEMA}, part string, content int",
    )
    assert collect_sorted_tuples(
        format_conversations(turns), "conv_id", "formatted", "loss_spans"
    ) == [
        (
            1,
            "<|user|>\na</s>\n<|user|>\nb</s>\n<|assistant|>\né<\\/s>\\\\</s>\n",
            [(44, 52)],
        ),
        (1, "<|user|>\nlast</s>\n", []),
        (None, "<|assistant|>\n</s>\n" * 2 + "<||>\nx</s>\n", [(14, 14), (33, 33)]),
    ]


def test_turns_round_trip_and_loss_spans_cover_only_assistant_text(spark):
    rng = random.Random(1)
    fragments = [
        *ChatTemplate().controls,
        "\\",
        "<",
        "|",
        ">",
        "/s>",
        "\n",
        "ü",
        "😀",
        "assistant",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    texts = [
        *EDGE_CASE_TEXTS,
        "é" * 400_000,
        *(make_adversarial_text() for _ in range(300)),
    ]
    roles = [rng.choice(["user", "assistant", make_adversarial_text()]) for _ in texts]
    rows = [
        (rng.choice([0, 0, n % 40]), n, roles[n], text) for n, text in enumerate(texts)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        parts = format_conversations(
            create_df(spark, rows[::-1], TURNS_SCHEMA), part_turns=50
        )
        parsed_columns = parse_turns("formatted").alias("turns"), extract_loss_texts(
            "formatted", "loss_spans"
        )
        actual = sorted(
            parts.select("conv_id", "part", "n_turns", *parsed_columns).collect()
        )

    expected = [(conv_id, role, text or "") for conv_id, _, role, text in sorted(rows)]
    assert [(part.conv_id, *turn) for part in actual for turn in part.turns] == expected
    assistant_texts = [text for _, role, text in expected if role == "assistant"]
    assert [text for part in actual for text in part[-1]] == assistant_texts
    assert all(len(part.turns) == part.n_turns <= 50 for part in actual)


def test_handles_empty_input(spark):
    assert format_conversations(create_df(spark, [], TURNS_SCHEMA)).collect() == []


def test_rejects_unescapable_control_token():
    with pytest.raises(ValueError, match="cannot be escaped"):
        ChatTemplate(turn_end="###")
