"""Tests for chat formatting and parsing. The conversations defined here are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import groupby

import pytest

from footfall.llm.chat import format_conversations, parse_turns
from footfall.llm.queries import compute_chat_digests, read_table
from footfall.runtime.session import unless_set
from tests.builders import explain_plan, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, read_stored_rows, table

DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def turns(spark, rows):
    return table(spark, rows, "conv_id long, turn long, role string, text string")


def expected_digests(rows):
    normalized = sorted(
        (c, n is None, n or 0, role or "", text or "") for c, n, role, text in rows
    )
    digests = []
    for conv_id, group in groupby(normalized, key=lambda row: row[0]):
        conv_turns = [row[3:] for row in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        digests.append((conv_id, len(conv_turns), hashes[0], len(loss_text), hashes[1]))
    return digests


def test_merges_consecutive_same_role_turns_into_one_message(spark):
    rows = [
        (1, 2, "assistant", "é</turn>"),
        (1, 1, "user", None),
        (1, 0, "user", "a\\b"),
    ]
    [row] = format_conversations(turns(spark, rows)).collect()
    assert row.formatted == (
        "<turn>user<say>a\\\\b<say></turn>\n<turn>assistant<say>é<\\/turn></turn>\n"
    )
    [(start, length)] = row.loss_spans
    assert row.formatted[start : start + length] == "é<\\/turn>"


def test_round_trip_preserves_sample_conversations(spark, sample_dir):
    rows = read_stored_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    digests_df = compute_chat_digests(read_table(spark, sample_dir, "conversations"))
    assert rows_of(digests_df, *DIGEST_COLUMNS) == expected_digests(rows)
    assert not re.search("Python|Arrow|Pandas", explain_plan(digests_df))


def test_round_trip_handles_markers_nulls_ties_duplicates_and_long_conversations(spark):
    rng = random.Random(1)
    fragments = [
        "<turn>",
        "</turn>\n",
        "<say>",
        "<",
        "\\",
        "turn>",
        "\n",
        "$1",
        "<\\say>",
        "📱",
        "x",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    def make_row(conv_id, turn):
        role = rng.choice(["user", "assistant", "assistant", None, make_fuzz_text()])
        return (
            conv_id,
            turn,
            role,
            rng.choice(
                [make_fuzz_text(), make_fuzz_text(), rng.choice(EDGE_CASE_TEXTS)]
            ),
        )

    rows = [
        make_row(rng.randrange(60), rng.choice([None, -1, 0, 1, 2, 5000]))
        for _ in range(500)
    ]
    rows += [*rows[:50], *(make_row(99, turn) for turn in range(3000))]
    rows += [make_row(97, 0) for _ in range(2500)]
    rows.append((98, 0, "assistant", "é" * 10**6))
    assert rows_of(
        compute_chat_digests(turns(spark, rows)), *DIGEST_COLUMNS
    ) == expected_digests(rows)
    assert format_conversations(turns(spark, rows)).where("conv_id = 99").count() == 3


def test_turns_per_row_are_bounded_with_tied_or_null_turn_numbers(spark):
    rng = random.Random(2)
    tied_turns = [
        (rng.choice(["user", "assistant"]), str(rng.randrange(90))) for _ in range(203)
    ]
    rows = [(None, 0, *turn) for turn in tied_turns] + [(1, None, "user", "again")] * 25
    with unless_set(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        formatted_df = format_conversations(
            turns(spark, [*rows, (1, 3, "user", "first")]), "user", 10
        )
        parsed_df = formatted_df.withColumn("said", parse_turns(formatted_df.formatted))
        parts = [
            list(map(tuple, row.said))
            for row in parsed_df.sort(parsed_df.columns[:3]).collect()
        ]
    assert parts[:21] == [
        sorted(tied_turns)[start : start + 10] for start in range(0, 203, 10)
    ]
    assert parts[21:] == [
        [("user", "first")],
        *([("user", "again")] * n for n in (10, 10, 5)),
    ]


def test_handles_null_conversation_id_and_empty_input(spark):
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "bc")]
    assert rows_of(compute_chat_digests(turns(spark, rows)), "conv_id", "n_turns") == [
        (None, 2)
    ]
    assert rows_of(compute_chat_digests(turns(spark, []))) == []


@pytest.mark.parametrize("limit", [2, 1024])
def test_merges_same_role_turns_across_output_rows(spark, limit):
    # Synthetic turns.
    conv_turns = [
        ("<say>", "a"),
        ("<say>", "b"),
        *(("assistant", t) for t in "cde"),
        ("user", ""),
    ]
    numberings = [range(6), range(1021, 1027), range(0, 6 * 10**9, 10**9), [None] * 6]
    conv_ids = [None, 1, 2, 3]
    rows = [
        (c, n, *turn)
        for c, numbers in zip(conv_ids, numberings)
        for n, turn in zip(numbers, conv_turns)
    ]
    expected = (
        "<turn><\\say><say>a<say>b</turn>\n"
        "<turn>assistant<say>c<say>d<say>e</turn>\n<turn>user<say></turn>\n"
    )
    formatted_df = format_conversations(turns(spark, rows), turns_per_segment=limit)
    parsed_df = formatted_df.withColumn("said", parse_turns(formatted_df.formatted))
    parsed_rows = parsed_df.sort("segment", "part").collect()
    for conv_rows in (
        [row for row in parsed_rows if row.conv_id == conv_id] for conv_id in conv_ids
    ):
        assert "".join(row.formatted for row in conv_rows) == expected
        assert [
            row.formatted[start : start + n]
            for row in conv_rows
            for start, n in row.loss_spans
        ] == [*"cde"]
        assert [tuple(turn) for row in conv_rows for turn in row.said] == conv_turns
    assert (
        rows_of(compute_chat_digests(turns(spark, rows)), "formatted_chars")
        == [(len(expected),)] * 4
    )
