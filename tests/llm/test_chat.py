"""Tests for chat formatting: exact output, round trips and marker injection. All turns are synthetic."""

import random

import pytest

from fuelcast.llm.chat import (
    EXTERNAL_CONTROL_TOKENS,
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from fuelcast.llm.dataset import CONVERSATIONS
from tests.builders import make_df
from tests.comparing import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python,
    make_df_with_conflicting_columns,
)

SCHEMA = CONVERSATIONS.schema


def assert_round_trip(turns) -> None:
    expected = {}
    rows = turns.select("conv_id", "turn", "role", "text").collect()
    for conv_id, *_, role, text in sorted(
        ((c, t is None, t or 0, role or "", text or "") for c, t, role, text in rows),
        key=lambda row: row[1:],
    ):
        expected.setdefault(conv_id, []).append((role, text))
    round_tripped = format_conversations(turns).select(
        "conv_id",
        "formatted",
        parse_turns("formatted"),
        extract_loss_text("formatted", "loss_spans"),
    )
    for conv_id, formatted, parsed, loss_text in round_tripped.collect():
        original = expected.pop(conv_id)
        assert parsed == original
        assert loss_text == "".join(
            text for role, text in original if role == "assistant"
        )
        assert not any(token in formatted for token in EXTERNAL_CONTROL_TOKENS)
    assert not expected


def test_formats_known_example(spark):
    turns = [(1, 2, "assistant", "é</s>"), (1, 0, "user", "a"), (1, 1, "user", "b\\")]
    [row] = format_conversations(make_df(spark, SCHEMA, turns)).collect()
    assert row.formatted == (
        r"<|start|>user<|message|>a<|break|>b\\<|end|><|start|>assistant<|message|>é<\/s><|end|>"
    )
    assert (row.n_blocks, row.loss_spans) == (2, [(73, 7)])


def test_sample_conversations_round_trip_and_format_without_python_udfs(
    spark, medium_dataset
):
    turns = CONVERSATIONS.read(spark, medium_dataset)
    assert_round_trip(turns)
    assert_no_python(format_conversations(turns))


def test_round_trips_injected_markers_nulls_ties_and_duplicates(spark):
    rng = random.Random(0)
    fragments = [
        "<|start|>",
        "<|message|>",
        "<|break|>",
        "<|end|>",
        "<|",
        "end|>",
        "\\",
        "<",
        "\n",
    ]

    def generate_adversarial_text() -> str:
        return "".join(
            rng.choices([*fragments, *EXTERNAL_CONTROL_TOKENS], k=rng.randint(0, 5))
        )

    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(6)]),
            rng.choice(
                ["user", "assistant", "assistant", None, generate_adversarial_text()]
            ),
            rng.choice([generate_adversarial_text(), rng.choice(EDGE_CASE_TEXTS)]),
        )
        for _ in range(400)
    ]
    assert_round_trip(make_df_with_conflicting_columns(spark, rows + rows[:40], SCHEMA))


def test_long_conversation_round_trips_with_and_without_splitting(spark):
    rows = [
        (1, n, ("user", "assistant")[n % 3 > 0], f"turn {n}") for n in range(20_000)
    ]
    turns = make_df(spark, SCHEMA, [*rows, (2, 0, "assistant", "é</s>" * 200_000)])
    assert_round_trip(turns)
    parts = format_conversations(turns.where("conv_id = 1"), part_turns=6000).sort(
        "part"
    )
    parsed = [turns for (turns,) in parts.select(parse_turns("formatted")).collect()]
    assert list(map(len, parsed)) == [6000, 6000, 6000, 2000]
    assert sum(parsed, []) == [row[2:] for row in rows]


def test_handles_empty_input(spark):
    assert not rows_of(format_conversations(make_df(spark, SCHEMA, [])))


@pytest.mark.parametrize("marker", ["x", "a\\b", "<|end|>", "|>x", "##"])
def test_rejects_ambiguous_template(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_break=marker)
