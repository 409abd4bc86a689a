"""Tests for chat example expansion and auditing. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from taktwerk.llm import chat
from taktwerk.llm.chat import ChatTemplate, audit_examples, expand_conversations
from taktwerk.runtime.session import create_local_dataframe
from tests.compare import assert_same_rows, table_to_rows
from tests.llm.corpora import with_clashing_columns

CONTROL_TOKENS = ["<|turn|>", "<|text|>", "<|end|>", "</s>", "[INST]", "[/INST]"]
TEXT_FRAGMENTS = [
    *CONTROL_TOKENS,
    "<\\|end|>",
    "<",
    "|end|>",
    "\\",
    "[",
    "INST]",
    "$0",
    "\n",
    "😀",
    "word ",
]


def create_turns_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def generate_random_turns(seed):
    """Generate turns with ties, duplicates and nulls, skewed so one conversation has a third of the rows."""
    rng, rows = random.Random(seed), []
    for _ in range(200):
        conv_id = rng.choice([0, rng.randrange(40), rng.randrange(40)])
        role = rng.choice(
            ["user", "assistant", "assistant", "system", "x<|text|>", None]
        )
        text = rng.choice(
            [None, *["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(8)))] * 9]
        )
        rows += [
            (conv_id, rng.choice([None, *range(-3, 30)]), role, text)
        ] * rng.choice([1, 1, 2])
    return rows


def compute_expected_audit(rows):
    """Compute ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256`` directly from the turns."""

    def compute_digest(texts):
        return hashlib.sha256("".join(texts).encode()).hexdigest()

    sorted_rows = sorted(
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    for conv_id, conv_rows in groupby(sorted_rows, lambda row: row[0]):
        turns = [row[3:] for row in conv_rows]
        replies = [text for role, text in turns if role == "assistant"]
        turns_sha256 = compute_digest(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), turns_sha256, sum(map(len, replies)), compute_digest(
            replies
        )


def reassemble_examples(parts_df):
    """Concatenate each example's parts and yield ``(conv_id, example, text, loss_text)``."""
    for key, example_parts in groupby(
        sorted(parts_df.collect()), lambda part: part[:2]
    ):
        *context_parts, last_part = example_parts
        assert all(part.loss_start is None for part in context_parts)
        assert last_part.part == len(context_parts)
        loss_text = (
            None
            if last_part.loss_start is None
            else last_part.text[last_part.loss_start : last_part.loss_end]
        )
        yield *key, "".join(
            part.text for part in [*context_parts, last_part]
        ), loss_text


def test_creates_one_example_per_reply_with_full_history(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "Yes?"),
        ("user", "😀"),
        ("assistant", ""),
        ("user", "Ok"),
    ]
    rows = [(1, turn_number, *message) for turn_number, message in enumerate(messages)]
    turns_df = create_turns_df(spark, [*rows, (None, 0, "assistant", "stray")])
    formatted = [f"<|turn|>{role}<|text|>{text}<|end|>" for role, text in messages]
    answered_examples = [
        (1, 0, "".join(formatted[:2]), "Yes?"),
        (1, 1, "".join(formatted[:4]), ""),
    ]
    assert (
        list(reassemble_examples(expand_conversations(turns_df))) == answered_examples
    )
    all_examples = reassemble_examples(
        expand_conversations(turns_df, keep_unanswered=True)
    )
    assert list(all_examples) == [*answered_examples, (1, 2, "".join(formatted), None)]


def test_escaping_round_trips_and_leaves_no_control_tokens(spark):
    rng, template = random.Random(12), ChatTemplate()
    texts = [
        "a < b \\ [c]",
        *("".join(rng.choices(TEXT_FRAGMENTS, k=n % 12)) for n in range(3000)),
    ]
    escaped = template.escape(F.col("text"))
    df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    rows = table_to_rows(df.select(escaped, template.unescape(escaped)))
    assert rows[0][0] == texts[0] and [row[1] for row in rows] == texts
    assert not any(token in row[0] for row in rows for token in CONTROL_TOKENS)


def test_rejects_ambiguous_markers():
    for turn_end in ("#", "\\n", "<s>x", ">>", "x<"):
        with pytest.raises(ValueError):
            ChatTemplate(turn_end=turn_end)


@pytest.mark.parametrize("keep_unanswered", [False, True])
def test_examples_are_independent_of_part_size(spark, keep_unanswered):
    turns_df = create_turns_df(spark, generate_random_turns(13))
    small_part_examples, large_part_examples = (
        list(
            reassemble_examples(
                expand_conversations(
                    turns_df, ChatTemplate(), keep_unanswered, turns_per_part
                )
            )
        )
        for turns_per_part in (4, 1000)
    )
    assert small_part_examples == large_part_examples


def test_dirty_and_very_long_turns_round_trip(spark):
    rows = [(99, 0, "user", "</s> " * 100_000), (99, 1, "assistant", "\\" * 50_000)]
    rows += generate_random_turns(14)
    turns_df = with_clashing_columns(create_turns_df(spark, rows))
    examples_df = expand_conversations(
        turns_df, keep_unanswered=True, turns_per_part=16
    )
    for input_df in (examples_df, examples_df.repartition(3)):
        audit_rows = table_to_rows(audit_examples(input_df))
        assert_same_rows([row[:5] for row in audit_rows], compute_expected_audit(rows))


def test_skewed_turn_number_is_split_into_bounded_parts(spark):
    rows = [(1, 0, "user", f"{n % 3}") for n in range(500)] + [
        (1, 1, "assistant", "Enough")
    ]
    examples_df = expand_conversations(create_turns_df(spark, rows), turns_per_part=8)
    assert max(part.text.count("<|turn|>") for part in examples_df.collect()) == 8
    assert_same_rows(
        [row[:5] for row in table_to_rows(audit_examples(examples_df))],
        compute_expected_audit(rows),
    )


def test_audit_sequentially_scans_only_parts_needed_for_digests(spark, monkeypatch):
    rows = [(1, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(400)]
    examples_df = expand_conversations(create_turns_df(spark, rows), turns_per_part=8)
    original_map_rows, row_counts = chat._map_rows, []

    def map_rows_spy(df, func):
        row_counts.append(df.count())
        return original_map_rows(df, func)

    monkeypatch.setattr(chat, "_map_rows", map_rows_spy)
    n_chars = sum(len(part.text) for part in examples_df.collect())
    expected = [
        (*audit_row, n_chars, 200) for audit_row in compute_expected_audit(rows)
    ]
    assert table_to_rows(audit_examples(examples_df)) == expected
    assert max(row_counts) == 200 + 49


def test_handles_empty_input(spark):
    assert audit_examples(expand_conversations(create_turns_df(spark, []))).count() == 0
