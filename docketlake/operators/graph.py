"""Traversals of a directed graph, given as an edge list of ``source`` and ``target``. Cycles are allowed.

Each traversal runs until convergence, with no iteration limit. Every iteration is materialized to
shared storage, which truncates the query plan and lets the traversal survive executor loss.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    least,
    lit,
    some,
    try_add,
    when,
)

from docketlake.operators.frames import (
    BROADCAST_ROWS,
    join_counted,
    join_null_safe,
    materialize,
    materialize_measured,
    union_all,
    with_group_aggregates,
)
from docketlake.operators.pairing import grid_join

ENDPOINT_COLUMNS = ["source", "target"]


def simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove duplicate edges, self-loops and edges with a null endpoint."""
    return (
        edges.filter(col("source") != col("target"))
        .select(*ENDPOINT_COLUMNS)
        .distinct()
    )


@dataclass(frozen=True)
class Stride:
    """A multi-hop edge list: ``steps`` holds the ``count`` node pairs connected by ``length`` hops."""

    length: int
    steps: DataFrame
    count: int

    @classmethod
    def of(cls, steps: DataFrame, length: int) -> Stride:
        materialized, metrics = materialize_measured(
            simplify_edges(steps), count=F.count("*")
        )
        return cls(length, materialized, metrics["count"])

    def advance(self, rows: DataFrame, count: int) -> DataFrame:
        """Extend each row's ``target`` by one stride and increase its ``depth``. ``count`` bounds the input row count."""
        join_sides = rows.withColumnRenamed("target", "via"), self.steps.toDF(
            "via", "target"
        )
        join_fn = partial(join_counted, left_rows=count, right_rows=self.count)
        extended = grid_join(*join_sides, "via", count * self.count, join_fn)
        return extended.drop("via").withColumn("depth", col("depth") + self.length)


def iter_strides(edges: DataFrame) -> Iterator[Stride]:
    """Yield a stride per iteration, doubling its length while its size stays near the edge count, as on chains.

    A traversal that is complete up to depth d extends its last ``length`` levels to reach depth d + ``length``.
    """
    stride = Stride.of(edges, 1)
    edge_count = stride.count
    while True:
        yield stride
        endpoints = stride.steps.selectExpr(
            "stack(2, source, 0D, 1D, target, 1D, 0D) AS (node, arriving, leaving)"
        )
        walk_counts = endpoints.groupBy("node").agg(
            (F.sum("arriving") * F.sum("leaving")).alias("walks")
        )
        if (walk_counts.agg(F.sum("walks")).first()[0] or 0) > 2 * edge_count:
            yield from itertools.repeat(stride)
        stride = Stride.of(
            stride.advance(stride.steps.withColumn("depth", lit(0)), stride.count),
            2 * stride.length,
        )


def materialize_pass(
    rows: DataFrame, frontier_depth: int
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize an iteration, counting all rows (``count``) and those at ``frontier_depth`` (``longest``)."""
    return materialize_measured(
        rows, count=F.count("*"), longest=count_if(col("depth") == frontier_depth)
    )


def paths_from(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return ``source``, ``target`` and minimum ``depth`` for every other node reachable from each start node.

    ``start_nodes`` has one row per ``source``, with its ``max_depth`` or null for no limit. Paths from
    other nodes are not enumerated.
    """
    seeds = start_nodes.select(
        "source", col("source").alias("target"), "max_depth", lit(0).alias("depth")
    )
    paths, metrics = materialize_pass(seeds, 0)
    path_batches = [paths]
    batch_counts = {0: metrics["count"]}
    frontier_depth = 0
    for stride in iter_strides(edges):
        known_paths, settled_depth = (
            union_all(path_batches),
            frontier_depth - stride.length,
        )
        if metrics["longest"] <= BROADCAST_ROWS:
            # Only sources on the frontier can advance. Once they fit in a broadcast, drop the rest before the shuffle.
            active_sources = paths.filter(col("depth") == frontier_depth).select(
                "source"
            )
            known_paths = known_paths.join(
                broadcast(active_sources), "source", "left_semi"
            )
        count = sum(
            row_count
            for batch_depth, row_count in batch_counts.items()
            if batch_depth > settled_depth
        )
        new_paths = (
            stride.advance(known_paths.filter(col("depth") > settled_depth), count)
            .filter(col("max_depth").isNull() | (col("depth") <= col("max_depth")))
            .unionByName(known_paths)
            .groupBy(*ENDPOINT_COLUMNS)
            .agg(F.min("max_depth").alias("max_depth"), F.min("depth").alias("depth"))
            .filter(col("depth") > frontier_depth)
        )
        frontier_depth += stride.length
        paths, metrics = materialize_pass(new_paths, frontier_depth)
        path_batches.append(paths)
        batch_counts[frontier_depth] = metrics["count"]
        if not metrics["longest"]:
            break
    return union_all(path_batches).filter("depth > 0").drop("max_depth")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``source``, ``target`` and minimum ``depth`` for all pairs of distinct nodes connected by a path.

    Each iteration extends only the frontier (the longest known paths) and deduplicates only against paths
    from the same sources. A small frontier, as on chains, is extended by entire known paths, doubling the
    depth. Where paths fan out, it is extended by single edges, which produces far fewer duplicate pairs.
    """
    one_hop_paths, metrics = materialize_measured(
        simplify_edges(edges).withColumn("depth", lit(1)), longest=F.count("*")
    )
    edge_count = path_count = metrics["longest"]
    path_batches, frontier_depth = [one_hop_paths], 1
    while metrics["longest"]:
        known_paths = union_all(path_batches)
        frontier = path_batches[-1].filter(col("depth") == frontier_depth)
        can_double = metrics["longest"] <= 2 * edge_count
        extensions, count, stride = (
            (known_paths, path_count, frontier_depth)
            if can_double
            else (one_hop_paths, edge_count, 1)
        )
        join_sides = frontier.select(
            "source", col("target").alias("via")
        ), extensions.withColumnRenamed("source", "via")
        new_paths = (
            grid_join(*join_sides, "via", metrics["longest"] * count)
            .filter(col("source") != col("target"))
            .groupBy(*ENDPOINT_COLUMNS)
            .agg((F.min("depth") + frontier_depth).alias("depth"))
            .join(
                known_paths.join(frontier, "source", "left_semi"),
                ENDPOINT_COLUMNS,
                "left_anti",
            )
        )
        frontier_depth += stride
        new_paths, metrics = materialize_pass(new_paths, frontier_depth)
        path_batches.append(new_paths)
        path_count += metrics["count"]
    return union_all(path_batches)


def propagate_min_label(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the minimum ``label`` over each ``node`` and its upstream nodes, omitting nodes with none.

    The state has one row per node. A node receives labels from its parents and from one ``ancestor`` whose
    distance doubles every iteration (pointer jumping), so long chains converge in few iterations.
    """
    edges = materialize(simplify_edges(edges))
    ancestors = edges.select(
        col("target").alias("node"), col("source").alias("ancestor")
    )
    messages = [
        labels.select("node", "label", when(lit(False), col("label")).alias("before")),
        ancestors,
    ]
    while True:
        merged = (
            union_all(messages)
            .groupBy("node")
            .agg(*[F.min(c).alias(c) for c in ("label", "before", "ancestor")])
        )
        is_changed = ~col("label").eqNullSafe(col("before"))
        state, metrics = materialize_measured(merged, changed=count_if(is_changed))
        if not metrics["changed"]:
            return state.filter(col("label").isNotNull()).select("node", "label")
        senders = state.withColumnRenamed("node", "source")
        receivers = state.select("node", col("ancestor").alias("source"))
        messages = [
            state.select("node", "label", col("label").alias("before")),
            senders.filter(is_changed)
            .join(edges, "source")
            .select(col("target").alias("node"), "label"),
            senders.join(receivers, "source").select("node", "label", "ancestor"),
        ]


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``: the smallest connected node, ignoring direction."""
    input_edges = materialize(simplify_edges(input_edges))
    edges = union_all(
        [
            input_edges,
            input_edges.select(*reversed(ENDPOINT_COLUMNS)).toDF(*ENDPOINT_COLUMNS),
        ]
    )
    initial_labels = edges.select(
        col("target").alias("node"), least(*ENDPOINT_COLUMNS).alias("label")
    )
    return propagate_min_label(edges, initial_labels).withColumnRenamed(
        "label", "component"
    )


def dependency_levels(edges: DataFrame) -> DataFrame:
    """Return the ``level`` of each ``node`` with dependencies: the length of the longest path ending at it.

    Each state row holds the path ``length`` from a source to a target; a null source stands for a root.
    Each iteration contracts sources with at most one unresolved dependency, which halves chains and keeps
    the state linear in size. Nodes left unresolved are on or downstream of a cycle and get a null level.
    """
    edges = materialize(edges.select(*ENDPOINT_COLUMNS).dropna().distinct())
    non_root_nodes = edges.selectExpr(
        "target AS source", "target AS awaited"
    ).distinct()
    dependencies = join_null_safe(edges, non_root_nodes, ["source"], "left")
    state = dependencies.selectExpr("awaited AS source", "target", "1 AS length")
    while True:
        contractible = with_group_aggregates(
            state, ["target"], F.count("source").alias("waits")
        ).filter(col("waits") <= 1)
        shortcuts = contractible.selectExpr(
            "target AS source", "struct(source, length) AS below", "waits"
        )
        contracted = (
            join_null_safe(state, shortcuts, ["source"], "left")
            .groupBy(
                expr("if(below IS NULL, source, below.source)").alias("source"),
                "target",
            )
            .agg(
                F.max(try_add("length", coalesce("below.length", lit(0)))).alias(
                    "length"
                ),
                some(col("waits") == 0).alias("was_grounded"),
            )
        )
        state, metrics = materialize_measured(
            contracted, grounded=count_if("was_grounded")
        )
        if not metrics["grounded"]:
            level = when(F.count("source") == 0, F.max("length"))
            return state.groupBy(col("target").alias("node")).agg(level.alias("level"))
