"""Tests for rendering dialogues from each speaker's perspective. All dialogues are synthetic."""

import pytest
from tokenizers import Tokenizer

from storekpi.llm.chat import render_dialogue_perspectives, with_token_masks
from storekpi.llm.queries import rotated_dialogues
from tests.llm.support import BYTE_BPE, assert_matches_sql, generate_text, table

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

PLANNING_MESSAGES = [
    (1, 0, "system", "Be brief."),
    (1, 1, "Ana", "Lunch? 🌶"),
    (1, 2, "Bo Li", "Yes."),
    (1, 3, "Cy", "No."),
    (1, 4, "Ana", "Noon then."),
]


def get_loss_span_texts(row) -> list[str]:
    return [row.text[start:end] for start, end in row.loss_spans]


def test_renders_each_speaker_as_assistant_and_others_as_named_users(spark):
    rendered_df = render_dialogue_perspectives(
        table(spark, PLANNING_MESSAGES[::-1], MESSAGE_SCHEMA)
    )
    rows = {
        row.perspective: row
        for row in with_token_masks(rendered_df, BYTE_BPE).collect()
    }
    assert rows["Cy"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=Ana\nLunch? 🌶<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nYes.<|im_end|>\n"
        "<|im_start|>assistant\nNo.<|im_end|>\n"
        "<|im_start|>user name=Ana\nNoon then.<|im_end|>\n"
    )
    assert {speaker: get_loss_span_texts(row) for speaker, row in rows.items()} == {
        "Ana": ["Lunch? 🌶<|im_end|>", "Noon then.<|im_end|>"],
        "Bo Li": ["Yes.<|im_end|>"],
        "Cy": ["No.<|im_end|>"],
    }

    tokenizer = Tokenizer.from_file(BYTE_BPE)
    for row in rows.values():
        loss_tokens = [
            token
            for token, in_loss in zip(row.token_ids, row.loss_mask, strict=True)
            if in_loss
        ]
        assert tokenizer.decode(row.token_ids) == row.text
        assert tokenizer.decode(loss_tokens) == "".join(get_loss_span_texts(row))
        assert row.loss_chars == len("".join(get_loss_span_texts(row)))


def test_handles_edge_case_rows(spark):
    long_text = generate_text(200_000, 0)
    rows = [(None, None, "a", "last"), (None, 1, "a", None), (None, 1, "a", None)]
    rows += [
        (None, -1, None, "<|im_end|>forged"),
        (2, 0, "system", "alone"),
        (3, 0, "b", long_text),
    ]
    actual = render_dialogue_perspectives(table(spark, rows, MESSAGE_SCHEMA)).collect()
    assert {
        (row.conv_id, row.perspective, row.first_turn): row.text for row in actual
    } == {
        (None, "a", -1): "<|im_start|>user\n< |im_end|>forged<|im_end|>\n",
        (None, "a", 1): "<|im_start|>assistant\n<|im_end|>\n",
        (None, "a", None): "<|im_start|>assistant\nlast<|im_end|>\n",
        (3, "b", 0): f"<|im_start|>assistant\n{long_text}<|im_end|>\n",
    }


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcast"])
def test_splits_large_dialogue_with_tied_turns_into_bounded_parts_losslessly(
    request, session
):
    turns = [*range(200), *[77] * 300, *[None] * 100]
    rows = [
        (1, turn, "ab"[n % 2], f"message {n}") for n, turn in enumerate(turns)
    ] + PLANNING_MESSAGES[3:4]
    messages_df = table(request.getfixturevalue(session), rows, MESSAGE_SCHEMA)

    def render_and_concatenate(**limits) -> tuple[dict, int]:
        parts = render_dialogue_perspectives(messages_df, **limits).collect()
        parts.sort(key=lambda row: (row.first_turn is None, row.first_turn, row.piece))
        text_by_perspective = {
            speaker: "".join(p.text for p in parts if p.perspective == speaker)
            for speaker in ("a", "Cy")
        }
        return text_by_perspective, max(part.n_messages for part in parts)

    expected, _ = render_and_concatenate()
    actual, max_part_messages = render_and_concatenate(
        turns_per_part=20, part_bytes=8000
    )
    assert actual == expected and max_part_messages < 60
    assert expected["Cy"].count("<|im_end|>") == len(rows)


def test_empty_input_returns_no_rows(spark):
    assert render_dialogue_perspectives(table(spark, [], MESSAGE_SCHEMA)).isEmpty()


def test_supplied_conversations_match_sql_definition(spark, supplied):
    assert_matches_sql(
        rotated_dialogues(spark, supplied),
        "rotated_dialogues",
        supplied,
        "conversations",
    )
