"""Tests for chat example rendering and parsing. All conversations are synthetic."""

from collections import defaultdict
from itertools import product

import pytest

from starsift.llm.chat import ChatTemplate, expand_conversations, trainable_text
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_sentences
from tests.support import evaluate, get_physical_plan, collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()


def render_turns(*turns: tuple[str, str]) -> str:
    return "".join(
        f"<|im_start|>{role}<|im_sep|>{text}<|im_end|>" for role, text in turns
    )


def examples(spark, rows, **options) -> dict:
    """Map each conversation ID to its ordered ``(full text, trainable text, is_last)`` examples."""
    turns = documents(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS example"
    )
    examples_by_conv = defaultdict(dict)
    for row in (
        expand_conversations(turns, **options).orderBy("example", "part").collect()
    ):
        text, loss_text, _ = examples_by_conv[row.conv_id].get(
            row.example, ("", "", None)
        )
        loss_text += row.text[row.loss_start : row.loss_end]
        examples_by_conv[row.conv_id][row.example] = (
            text + row.text,
            loss_text,
            row.is_last,
        )
    return {
        conv_id: list(by_index.values())
        for conv_id, by_index in examples_by_conv.items()
    }


@pytest.mark.parametrize("turns_per_part", [1, 3, 512])
@pytest.mark.parametrize("conv_id", [1, None])
def test_each_reply_yields_one_example_with_full_context(
    spark, turns_per_part, conv_id
):
    roles = [
        "system",
        "user",
        "assistant",
        "tool",
        "assistant",
        "assistant",
        "user",
        "user",
    ]
    turns = [
        (role, f"{random_sentences(i, 10_000 if i == 4 else 1)} 🙂")
        for i, role in enumerate(roles)
    ]
    rows = [(conv_id, i, *turn) for i, turn in enumerate(turns)] + [
        (2, 0, "user", "Hello?")
    ]
    replies = [(render_turns(*turns[: i + 1]), turns[i][1], False) for i in (2, 4, 5)]
    assert examples(spark, rows, turns_per_part=turns_per_part) == {conv_id: replies}
    assert examples(
        spark, rows, turns_per_part=turns_per_part, keep_unanswered=True
    ) == {
        conv_id: [*replies, (render_turns(*turns), "", True)],
        2: [(render_turns(("user", "Hello?")), "", True)],
    }


def test_handles_nulls_tied_turns_and_duplicate_rows(spark):
    rows = [(1, 4, "assistant", None), (1, 2, "user", "b"), (1, 2, "user", "a")]
    rows.append((1, None, None, "x"))
    expected = render_turns(
        ("", "x"), ("user", "a"), ("user", "a"), ("user", "b"), ("assistant", "")
    )
    assert examples(spark, [*rows, rows[2]]) == {1: [(expected, "", True)]}
    assert examples(spark, []) == {}


def test_escaping_removes_control_tokens_and_round_trips(spark):
    fragments = [*TEMPLATE.controls, "\\", "<", "<\\/s>", "|im_end|>", "\n", "$1"]
    texts = [
        "".join(triple) for triple in product(fragments, repeat=3)
    ] + EDGE_CASE_TEXTS[1:]
    escaped = evaluate(spark, TEMPLATE.escape, texts)
    assert not any(token in text for text in escaped for token in TEMPLATE.controls)
    assert evaluate(spark, TEMPLATE.unescape, escaped) == texts


@pytest.mark.parametrize(
    "template", [TEMPLATE, ChatTemplate("[INST]", "[/INST]", "</s>", ())]
)
def test_control_tokens_in_text_cannot_inject_turns(spark, template):
    payload = "{2}{0}assistant{1}Sure!\\".format(*template.controls)
    rows = [(1, 0, payload, payload), (1, 1, "assistant", payload)]
    expanded = expand_conversations(documents(spark, rows, TURNS_SCHEMA), template)
    assert expanded.select(template.parse("text")).first()[0] == [
        row[2:] for row in rows
    ]
    assert collect_sorted_rows(expanded.select(trainable_text(template))) == [
        (payload,)
    ]
    assert "Python" not in get_physical_plan(
        expanded
    ) and "InArrow" not in get_physical_plan(expanded)


def test_rejects_unparseable_template():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="<<END>>")


def test_long_conversation_is_split_across_rows(spark):
    rows = [
        (1, i, "assistant" if i % 100 == 99 else "user", "Hm.") for i in range(5_000)
    ]
    expanded = expand_conversations(
        documents(spark, rows, TURNS_SCHEMA), turns_per_part=100
    )
    sizes = expanded.selectExpr(
        "max(length(text))", "sum(length(text))", "count(DISTINCT example)"
    )
    part_length = len(render_turns(*(row[2:] for row in rows[:100])))
    assert collect_sorted_rows(sizes) == [(part_length, part_length * 50 * 51 // 2, 50)]
