"""Flatten reply trees into conversations by selecting the highest-scoring root-to-leaf paths.

Ancestors are resolved by pointer jumping: each self-join doubles the distance covered, so a depth of d
takes log2(d) joins. The same jump tables then expand the selected paths into messages. A message with
many replies is an ordinary skewed join key, which Spark splits. Texts are excluded from these joins and
shuffled once, directly to the task that formats them. Only conversations too long for one task need
additional shuffles of their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    nanvl,
    spark_partition_id,
    struct,
    try_subtract,
    zeroifnull,
)

from docketlake.operators.frames import (
    with_join_hint,
    materialize,
    materialize_measured,
    materialize_salted,
    union_all,
)
from docketlake.operators.ranking import top_n_per_group

PART_TURNS = 1024

_FLAT_TURN_COLUMNS = ["conv_id", "turn", "role", "text"]
_MESSAGE_KEY = ["conv_id", "message_id"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert flat rows (``conv_id``, integer ``turn``, ``role``, ``text``) into a linear chain of replies.

    Rows are ordered by turn, role and text, with nulls last. Duplicate rows are kept as separate messages.
    Consecutive turn numbers are reused as ids; only conversations with gaps, ties or nulls are sorted.
    """
    turns = turns.select(*_FLAT_TURN_COLUMNS)
    turn = col("turn").cast("long")
    is_consecutive = (count_distinct(turn) == count("*")) & (
        try_subtract(F.max(turn), F.min(turn)) < count("*")
    )
    sequence_checks = turns.groupBy("conv_id").agg(is_consecutive.alias("counts_up"))
    irregular_ids = with_join_hint(
        sequence_checks.filter("counts_up IS NOT TRUE").select("conv_id")
    )
    numbered = turns.join(irregular_ids, "conv_id", "left_anti").select(
        "conv_id",
        turn.alias("message_id"),
        try_subtract(turn, lit(1)).alias("parent_id"),
        "role",
        "text",
    )
    renumbered = _assign_sequential_ids(
        turns.join(irregular_ids, "conv_id", "left_semi")
    )
    return union_all([numbered, renumbered]).withColumn("score", lit(0.0))


def select_best_branches(
    messages: DataFrame, branches: int = 1, *, part_turns: int = PART_TURNS
) -> DataFrame:
    """Return each conversation's best paths as turns: ``conv_id``, ``branch``, ``score``, ``turn``, ``role``, ``text``.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Paths
    are ranked from 1 by mean score, then length, then smallest leaf id; turns are numbered from 0.
    Each path is split into ``parts`` chunks of up to ``part_turns`` turns; ``part`` is the zero-based chunk index.

    A message with a null or missing parent is a root. Messages in or below a cycle belong to no path, and
    those with a null conversation or message id are dropped. Null and NaN scores count as 0. Messages with
    the same id are deduplicated, keeping the highest score. Roles and texts pass through unchanged, at any
    length and including nulls. Other input columns are ignored, and empty input returns no rows.
    """
    messages = messages.dropna(subset=_MESSAGE_KEY)
    replies = _select_best_versions(
        messages.select(*_MESSAGE_KEY, _version_struct("parent_id"))
    )
    replies = materialize(replies.select(*_MESSAGE_KEY, "version.*"))
    paths, jump_tables = _build_ancestor_tables(replies)
    parent_ids = replies.selectExpr("conv_id", "parent_id AS message_id").distinct()
    leaves = paths.join(parent_ids, _MESSAGE_KEY, "left_anti").withColumn(
        "score", col("total") / col("length")
    )
    top_leaves = top_n_per_group(
        leaves, ["conv_id"], [desc("score"), desc("length"), "message_id"], branches
    )
    turns = top_leaves.selectExpr(
        *_MESSAGE_KEY, "position AS branch", "score", "length", "length - 1 AS turn"
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        turns = _with_ancestors(turns, jump_table, 1 << level)
    part_columns = {
        "part": floor(col("turn") / part_turns),
        "parts": ceil(col("length") / part_turns),
    }
    enriched = _with_versions(
        materialize(turns).withColumns(part_columns).drop("length"),
        messages,
        part_turns,
    )
    return enriched.select(
        "conv_id",
        "branch",
        "score",
        "turn",
        "version.role",
        "version.text",
        *part_columns,
    )


def _assign_sequential_ids(turns: DataFrame) -> DataFrame:
    """Assign ids in global sort order, with each row's predecessor as its parent.

    A conversation's first row has no predecessor in the same conversation, which makes it a root.
    """
    order = [asc_nulls_last(name) for name in _FLAT_TURN_COLUMNS]
    # Range partitioning splits long conversations, and the salt lets it split identical rows too.
    # Ids are consecutive within a partition, so only the last one is passed to the next partition.
    sorted_df = (
        materialize_salted(turns, "salt")
        .repartitionByRange(*order, "salt")
        .drop("salt")
    )
    sorted_df = sorted_df.sortWithinPartitions(*order)
    sorted_df = materialize(
        sorted_df.withColumns(
            {"range": spark_partition_id(), "id": monotonically_increasing_id()}
        )
    )
    id_ranges = sorted_df.groupBy("range").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    id_ranges = id_ranges.withColumn(
        "previous", lag("last").over(Window.orderBy("range"))
    )
    return sorted_df.join(broadcast(id_ranges), "range").selectExpr(
        "conv_id",
        "id AS message_id",
        "if(id = first, previous, id - 1) AS parent_id",
        "role",
        "text",
    )


def _version_struct(*columns: str) -> Column:
    """Build a struct that orders messages with the same id by ``score``, then by ``columns``."""
    score = nanvl(zeroifnull(col("score").cast("double")), lit(0.0)).alias("score")
    return struct(score, *columns).alias("version")


def _select_best_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy(*_MESSAGE_KEY).agg(F.max("version").alias("version"))


def _with_versions(turns: DataFrame, messages: DataFrame, part_turns: int) -> DataFrame:
    """Attach the best message ``version`` to each turn, partitioning the result by conversation and part.

    A conversation of at most ``part_turns`` rows has only part 0, so its texts need no join to find their partition.
    """
    versions = messages.select(
        *_MESSAGE_KEY, _version_struct("parent_id", "role", "text")
    )
    long_convs = with_join_hint(
        messages.groupBy("conv_id")
        .count()
        .filter(col("count") > part_turns)
        .select("conv_id")
    )
    short_versions = versions.join(long_convs, "conv_id", "left_anti").withColumn(
        "part", lit(0)
    )
    part_lookup = (
        turns.join(long_convs, "conv_id", "left_semi")
        .select(*_MESSAGE_KEY, "part")
        .distinct()
    )
    long_versions = _select_best_versions(
        versions.join(long_convs, "conv_id", "left_semi")
    ).join(part_lookup, _MESSAGE_KEY)
    combined = union_all([turns, short_versions, long_versions]).repartition(
        "conv_id", "part"
    )
    best_version = F.max("version").over(Window.partitionBy(*_MESSAGE_KEY, "part"))
    return combined.withColumn("version", best_version).filter(col("turn").isNotNull())


def _build_ancestor_tables(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each message's path ``length`` and ``total`` score, and jump tables of ancestors 1, 2, 4, ... levels up."""
    parents = messages.selectExpr(
        "conv_id", "message_id AS parent_id", "message_id AS above"
    )
    # A path segment runs from just below ``above`` to its message. ``above`` is null once it includes the root.
    segments = messages.join(parents, ["conv_id", "parent_id"], "left").selectExpr(
        *_MESSAGE_KEY, "above", "1L AS length", "score AS total"
    )
    complete_paths = []
    jump_tables = []
    is_complete = col("above").isNull()
    while True:
        segments, counts = materialize_measured(
            segments, complete=count_if(is_complete), open=count("above")
        )
        complete_paths.append(segments.filter(is_complete))
        # If no segment reached a root in this iteration, the remaining ones are in or below cycles.
        if not counts["open"] or not counts["complete"]:
            return union_all(complete_paths), jump_tables
        jump_tables.append(segments.filter(~is_complete))
        ancestors = union_all([jump_tables[-1], *complete_paths]).selectExpr(
            "conv_id", "message_id AS above", "struct(*) AS upper"
        )
        segments = (
            jump_tables[-1]
            .join(ancestors, ["conv_id", "above"])
            .selectExpr(
                *_MESSAGE_KEY,
                "upper.above",
                "length + upper.length AS length",
                "total + upper.total AS total",
            )
        )


def _with_ancestors(
    turns: DataFrame, jump_table: DataFrame, distance: int
) -> DataFrame:
    """Return the turns plus each turn's ancestor ``distance`` levels up its path, where one exists."""
    turn_and_ancestor = expr(
        "array(struct(message_id, turn), struct(above AS message_id, turn - distance AS turn))"
    )
    joined = turns.join(
        jump_table.select(*_MESSAGE_KEY, "above"), _MESSAGE_KEY, "left"
    ).withColumn("distance", lit(distance))
    return joined.select(
        "conv_id", "branch", "score", "length", inline(turn_and_ancestor)
    ).filter("turn >= 0")
