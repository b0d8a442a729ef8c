r"""Format conversations as training texts with a loss mask, and parse them back.

A turn is formatted as ``### role:\ntext</turn>\n``. Control strings inside roles and texts are escaped as
a backslash and a digit, so a message cannot inject a turn and the original can be restored.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    length,
    lit,
    replace,
    sort_array,
    struct,
    when,
)

from docketlake.llm.batches import arrow_schema, limit_batch_size, text_or_empty
from docketlake.operators.frames import union_all

TURN_START, ROLE_END, TURN_END = "### ", ":\n", "</turn>\n"
# Escape backslashes first to avoid double-escaping the other escape sequences.
TEXT_ESCAPES = {"\\": r"\0", "###": r"\1", "</turn>": r"\2"}
ROLE_ESCAPES = {**TEXT_ESCAPES, "\n": r"\3"}

_TURN_PATTERN = re.compile(f"{TURN_START}([^\n]*){ROLE_END}(.*?){TURN_END}", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"\\[0-3]")
_UNESCAPE_MAP = {escape: control for control, escape in ROLE_ESCAPES.items()}
_DIGEST_FIELDS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_conversations(
    turns: DataFrame, *, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format the turns from ``select_best_branches`` as training texts.

    Returns ``conv_id``, ``branch``, ``part``, ``parts``, ``text`` and ``loss_spans``. Each span holds the
    zero-based ``start`` and the ``length``, in characters, of a message from one of the ``loss_roles``.
    Each conversation produces one row. Very long ones produce one row per part, whose texts concatenate to
    the full conversation, so no row or task has to hold all of it. Null roles and texts become empty strings.
    Texts are never truncated, extra input columns are ignored, and empty input produces empty output.
    """
    header = concat(
        lit(TURN_START), _escape(text_or_empty("role"), ROLE_ESCAPES), lit(ROLE_END)
    )
    body = _escape(text_or_empty(), TEXT_ESCAPES)
    keys = ["conv_id", "branch", "part", "parts"]
    formatted = turns.select(
        *keys,
        "turn",
        concat(header, body, lit(TURN_END)).alias("text"),
        when(col("role").isin(*loss_roles), length(body)).cast("long").alias("length"),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("turn", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = formatted.withColumn(
        "start",
        F.sum(length("text")).over(running_window) - len(TURN_END) - col("length"),
    )
    return with_offsets.groupBy(*keys).agg(
        array_join(sort_array(collect_list(struct("turn", "text")))["text"], "").alias(
            "text"
        ),
        sort_array(
            collect_list(when(col("length") > 0, struct("start", "length")))
        ).alias("loss_spans"),
    )


def unescape(text: str) -> str:
    """Restore the control strings in an escaped role or text."""
    return _ESCAPE_PATTERN.sub(lambda match: _UNESCAPE_MAP[match[0]], text)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a formatted text into one ``(role, content)`` pair per turn."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(text)
    ]


def digest_conversations(formatted: DataFrame) -> DataFrame:
    r"""Parse and hash the formatted parts of each ``conv_id`` and ``branch`` for comparison with the source.

    ``turns_sha256`` covers ``role\ntext\n`` for each of the ``n_turns``; ``loss_sha256`` and ``loss_chars``
    cover the unescaped text in the loss spans. Single-part conversations are processed without a shuffle.
    Multi-part conversations are repartitioned, and their parts are hashed incrementally in order.
    """
    output_ddl = f"{formatted.select('conv_id', 'branch').schema.toNullable().toDDL()}, {_DIGEST_FIELDS}"
    schema = arrow_schema(output_ddl)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        conversations = itertools.groupby(
            parts, lambda part: (part["conv_id"], part["branch"])
        )
        rows = (
            dict(zip(schema.names, (*key, *_digest_parts(group))))
            for key, group in conversations
        )
        while batch_rows := list(itertools.islice(rows, 4096)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    single_part = formatted.filter("parts = 1")
    multi_part = formatted.filter("parts > 1")
    sorted_parts = multi_part.repartition("conv_id", "branch").sortWithinPartitions(
        "conv_id", "branch", "part"
    )
    return union_all(
        limit_batch_size(df).mapInArrow(digest_partition, output_ddl)
        for df in (single_part, sorted_parts)
    )


def _digest_parts(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, content in parse_turns(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{content}\n".encode())
        for span in part["loss_spans"]:
            content = unescape(
                part["text"][span["start"] : span["start"] + span["length"]]
            )
            loss_chars += len(content)
            loss_hash.update(content.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    for control, escape in escapes.items():
        text = replace(text, lit(control), lit(escape))
    return text
