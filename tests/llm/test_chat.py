"""Tests for reply trees and chat formatting. All messages are synthetic."""

import hashlib
import itertools
import math
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from docketlake.llm.chat_format import (
    digest_conversations,
    format_conversations,
    parse_turns,
    unescape,
)
from docketlake.llm.reply_trees import (
    PART_TURNS,
    select_best_branches,
    turns_to_messages,
)
from docketlake.operators.frames import constant_table
from docketlake.session import settings_in_force
from tests.llm.support import get_physical_plan, with_conflicting_columns
from tests.support import to_multiset

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
FLAT_TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TURNS_SCHEMA = "conv_id long, branch int, turn long, role string, text string, part long, parts long"


@pytest.mark.parametrize("part_turns", [8, PART_TURNS])
def test_best_branches_match_brute_force(spark, part_turns):
    rng = random.Random(10)
    messages = []
    expected = {}
    for conv_id, (size, lookback) in enumerate(
        [(1, 1), (8, 1), (9, 1), (40, 2), (40, 6), (60, 60)]
    ):
        scores, paths = [float(rng.randrange(3)) for _ in range(size)], [[0]]
        for message_id in range(1, size):
            paths.append(
                paths[rng.randrange(max(0, message_id - lookback), message_id)]
                + [message_id]
            )
        for message_id, path in enumerate(paths):
            messages.append(
                (
                    conv_id,
                    message_id,
                    path[-2] if message_id else None,
                    "user",
                    str(message_id),
                    scores[message_id],
                )
            )
        leaf_paths = [
            path for path in paths if not any(other[:-1] == path for other in paths)
        ]
        ranked = sorted(
            (-sum(scores[m] for m in path) / len(path), -len(path), path[-1], path)
            for path in leaf_paths
        )
        for branch, (neg_score, _, _, path) in enumerate(ranked[:3], 1):
            num_parts = math.ceil(len(path) / part_turns)
            for turn, message_id in enumerate(path):
                expected[
                    conv_id,
                    branch,
                    -neg_score,
                    turn,
                    "user",
                    str(message_id),
                    turn // part_turns,
                    num_parts,
                ] = 1
    assert (
        to_multiset(
            select_best_branches(
                constant_table(spark, messages, MESSAGES_SCHEMA),
                branches=3,
                part_turns=part_turns,
            )
        )
        == expected
    )


def test_treats_orphans_as_roots_and_drops_cycles(spark):
    messages = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "worse copy", 1.0),
        (1, 2, 1, "assistant", "better copy", 4.0),
        (1, 3, 1, "assistant", "unscored", float("nan")),
        (2, 1, 2, "user", "cycle", 9.0),
        (2, 2, 1, "user", "cycle", 9.0),
        (2, 3, 2, "user", "below a cycle", 9.0),
        (3, 1, 1, "user", "own parent", 9.0),
        (None, 1, None, "user", "no conversation", 9.0),
        (4, None, None, "user", "no id", 9.0),
    ]
    turns_df = select_best_branches(
        with_conflicting_columns(
            constant_table(spark, messages, MESSAGES_SCHEMA), "above", "turn", "length"
        )
    )
    assert to_multiset(turns_df, "conv_id", "score", "turn", "text") == {
        (1, 2.0, 0, "orphan"): 1,
        (1, 2.0, 1, "better copy"): 1,
    }


def test_flat_turns_preserve_ties_duplicates_and_nulls(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 5, None, None),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
    ]
    flat_df = with_conflicting_columns(
        constant_table(spark, rows, FLAT_TURNS_SCHEMA), "score", "total"
    )
    (formatted,) = format_conversations(
        select_best_branches(turns_to_messages(flat_df))
    ).collect()
    assert parse_turns(formatted.text) == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "z"),
    ]


def test_duplicate_turns_are_linked_across_multiple_partitions(spark):
    flat_df = constant_table(spark, [(1, 0, "user", "again")] * 2000, FLAT_TURNS_SCHEMA)
    with settings_in_force(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        messages = (
            turns_to_messages(flat_df)
            .select("message_id", "parent_id", spark_partition_id())
            .collect()
        )
    message_ids, parent_ids, partition_ids = zip(*sorted(messages))
    assert len(set(message_ids)) == 2000 and parent_ids == (None, *message_ids[:-1])
    assert len(set(partition_ids)) >= 2


def test_preserves_order_for_arbitrary_turn_numbers(spark):
    min_long, max_long = -(2**63), 2**63 - 1
    turn_sequences = [
        range(3),
        range(5, 16),
        range(0, 33, 3),
        [0, 0, 2],
        [None],
        [min_long, min_long + 1],
        [min_long, max_long],
    ]
    rows = [
        (conv_id, turn, "user", f"{index:02}")
        for conv_id, turns in enumerate(turn_sequences)
        for index, turn in enumerate(turns)
    ]
    turns_df = select_best_branches(
        turns_to_messages(constant_table(spark, rows[::-1], FLAT_TURNS_SCHEMA)),
        part_turns=4,
    )
    transcripts = [
        "".join(f"user\n{index:02}\n" for index in range(len(turns)))
        for turns in turn_sequences
    ]
    expected = {
        (conv_id, hashlib.sha256(text.encode()).hexdigest()): 1
        for conv_id, text in enumerate(transcripts)
    }
    assert (
        to_multiset(
            digest_conversations(format_conversations(turns_df)),
            "conv_id",
            "turns_sha256",
        )
        == expected
    )


def test_formatting_adds_no_shuffle(spark):
    turns_df = select_best_branches(
        constant_table(spark, [(1, 1, None, "user", "hello", 0.0)], MESSAGES_SCHEMA)
    )
    assert get_physical_plan(format_conversations(turns_df)).count(
        "Exchange"
    ) == get_physical_plan(turns_df).count("Exchange")


def test_applies_chat_template_and_computes_loss_spans(spark):
    turns_df = constant_table(
        spark,
        [(1, 1, 1, "assistant", "</turn>🙂", 0, 1), (1, 1, 0, "user", "é?", 0, 1)],
        TURNS_SCHEMA,
    )
    (formatted,) = format_conversations(turns_df).collect()
    assert formatted.text == "### user:\né?</turn>\n### assistant:\n\\2🙂</turn>\n"
    assert list(map(tuple, formatted.loss_spans)) == [(35, 3)]


def test_escaping_prevents_turn_injection_in_multipart_conversation(spark):
    fragments = [
        "",
        "#",
        "###",
        "### user:\n",
        "</turn>",
        "</tu",
        "rn>\n",
        "\\",
        "\\1",
        "0",
        ":\n",
        "🙂",
    ]
    texts = [
        "".join(combination) for combination in itertools.product(fragments, repeat=3)
    ] + ["long " * 200_000]
    messages = [
        ("assistant" if turn % 2 else text, text) for turn, text in enumerate(texts)
    ]
    turns_df = constant_table(
        spark,
        [(1, 1, turn, *pair, turn // 100, 18) for turn, pair in enumerate(messages)],
        TURNS_SCHEMA,
    )
    formatted_df = format_conversations(turns_df)
    parts = formatted_df.sort("part").collect()
    assistant_text = "".join(text for role, text in messages if role == "assistant")
    assert len(parts) == 18
    assert parse_turns("".join(part.text for part in parts)) == messages
    assert (
        "".join(
            unescape(p.text[start : start + length])
            for p in parts
            for start, length in p.loss_spans
        )
        == assistant_text
    )
    (digest,) = digest_conversations(formatted_df).collect()
    transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
    assert digest.turns_sha256 == hashlib.sha256(transcript.encode()).hexdigest()
    assert (digest.loss_chars, digest.loss_sha256) == (
        len(assistant_text),
        hashlib.sha256(assistant_text.encode()).hexdigest(),
    )


def test_empty_input_returns_no_conversations(spark):
    turns_df = select_best_branches(
        turns_to_messages(constant_table(spark, [], FLAT_TURNS_SCHEMA))
    )
    assert digest_conversations(format_conversations(turns_df)).collect() == []
