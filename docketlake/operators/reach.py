"""Per-node reachability counts and depths, computed without enumerating the transitive closure.

For each non-isolated ``node``, both summaries return its ``upstream`` and ``downstream`` node counts and
``max_depth``, the distance to the farthest downstream node. They propagate reachable sets along the edges
in both directions at once, as bitmaps for exact counts or as sketches for estimates.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from docketlake.operators.frames import (
    join_counted,
    materialize,
    materialize_measured,
    union_all,
)
from docketlake.operators.graph import (
    ENDPOINT_COLUMNS,
    paths_from,
    simplify_edges,
    materialize_pass,
    iter_strides,
)
from docketlake.operators.pairing import grid_join
from docketlake.operators.ranking import with_running_total

# 2^12 registers give a standard error of 1.6%. Sets of up to a few hundred nodes are counted exactly.
SKETCH_BITS = 12

# When estimating join size, this many sketch bytes count as one row of keys.
ROW_BYTES = 100

# Hub selection affects only performance, not the result.
HUB_DEGREE = 2000
MAX_HUBS = 16


def reach_summary(edges: DataFrame, hub_degree: int = HUB_DEGREE) -> DataFrame:
    """Compute the exact reachability summary.

    A table with a million writers and a million readers connects 10^12 pairs. Nodes with the same distances
    to such hubs reach the same nodes through them, so they are counted per equivalence class, and bitmaps
    traverse only the hub-free graph. If most pairs are still reachable there, the bitmaps need one row per
    64 pairs. No known exact method avoids this growth; ``approx_reach_summary`` does.
    """
    edges = materialize(simplify_edges(edges))
    degrees = materialize(
        edges.select(explode(array(*ENDPOINT_COLUMNS)).alias("node"))
        .groupBy("node")
        .count()
    )
    top_degree_nodes = (
        degrees.filter(col("count") >= hub_degree)
        .orderBy(desc("count"), "node")
        .limit(MAX_HUBS)
    )
    hubs, metrics = materialize_measured(
        top_degree_nodes.select("node"), count=count("*")
    )
    nodes = _in_both_directions(degrees).select("target")
    if not metrics["count"]:
        return _summarize_reach(
            _count_reachable_with_bitmaps(
                edges, nodes.withColumn("source_class", lit(0))
            )
        )

    from_hubs = materialize(_distances_from_hubs(edges, hubs))
    # The distance from a hub to a node equals the distance from that node to the hub in the reversed graph.
    to_hubs = from_hubs.withColumn(
        "target", col("target").withField("upstream", ~col("target.upstream"))
    )
    for endpoint in ENDPOINT_COLUMNS:
        edges = edges.join(hubs.toDF(endpoint), endpoint, "left_anti")
    classified_nodes = nodes.join(
        to_hubs.selectExpr("target", "class AS source_class"), "target", "left"
    )
    return _summarize_reach(
        _with_paths_through_hubs(
            _count_reachable_with_bitmaps(edges, classified_nodes), from_hubs, to_hubs
        )
    )


def approx_reach_summary(edges: DataFrame) -> DataFrame:
    """Estimate reachability with one HyperLogLog sketch per node and direction. State is linear in the node count.

    Adding a node may leave a sketch unchanged, so ``max_depth`` can be underestimated for large sets.
    """
    edges, edge_metrics = materialize_measured(
        _edges_in_both_directions(simplify_edges(edges)), edges=count("*")
    )
    nodes = _in_both_directions(edges.select("target.node").distinct())
    initial_sketches = nodes.groupBy("target").agg(
        hll_sketch_agg(xxhash64("node"), SKETCH_BITS).alias("sketch")
    )
    state, metrics = _materialize_sketches(
        initial_sketches.withColumns({"size": lit(1).cast("long"), "depth": lit(0)}), 0
    )
    for depth in itertools.count(1):
        senders = state.filter(col("depth") == depth - 1).selectExpr(
            "target AS source", "sketch"
        )
        messages = join_counted(
            senders, edges, "source", metrics["weight"], edge_metrics["edges"]
        )
        merged = (
            union_all([state, messages.drop("source")])
            .groupBy("target")
            .agg(
                hll_union_agg("sketch").alias("sketch"),
                F.max("size").alias("size"),
                F.max("depth").alias("depth"),
            )
        )
        estimated_size = hll_sketch_estimate("sketch")
        last_growth_depth = when(estimated_size > col("size"), depth).otherwise(
            col("depth")
        )
        updates = {"depth": last_growth_depth, "size": greatest(estimated_size, "size")}
        state, metrics = _materialize_sketches(merged.withColumns(updates), depth)
        if not metrics["grown"]:
            break
    return _summarize_reach(state)


def _materialize_sketches(
    state: DataFrame, depth: int
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize an iteration, counting the sketches ``grown`` at ``depth`` and their ``weight`` in row equivalents."""
    has_grown = col("depth") == depth
    row_equivalents = F.sum(when(has_grown, ceil(length("sketch") / ROW_BYTES)))
    return materialize_measured(
        state, grown=count_if(has_grown), weight=zeroifnull(row_equivalents)
    )


def _count_reachable_with_bitmaps(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return partial counts (``size``) of reachable nodes by ``target``, ``source_class`` and ``depth``.

    Each state row is a bitmap over 64 nodes of one class, with a bit set for each node that reaches the target.
    """
    seeds = with_running_total(
        nodes, ["target.upstream", "target.node"], lit(1), ["source_class"]
    ).selectExpr(
        "target",
        "source_class",
        "total_before DIV 64 AS block",
        "0 AS depth",
        "shiftleft(1L, int(total_before % 64)) AS bits",
    )
    state, metrics = materialize_pass(seeds, 0)
    bitmap_key = ["target", "source_class", "block"]
    bitmap_batches = [state]
    frontier_depth = 0
    prior_levels_window = (
        Window.partitionBy(*bitmap_key)
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for stride in iter_strides(_edges_in_both_directions(edges)):
        # Compact the levels that will not be extended again into a single row.
        settled_depth = frontier_depth - stride.length
        frontier_depth = frontier_depth + stride.length
        levels = (
            state.unionByName(
                stride.advance(
                    state.filter(col("depth") > settled_depth), metrics["count"]
                )
            )
            .groupBy(*bitmap_key, greatest("depth", lit(settled_depth)))
            .agg(F.max("depth").alias("depth"), bit_or("bits").alias("bits"))
        )
        new_bits = col("bits").bitwiseAND(
            bitwise_not(zeroifnull(bit_or("bits").over(prior_levels_window)))
        )
        state, metrics = materialize_pass(
            levels.select(*bitmap_key, "depth", new_bits.alias("bits")).filter(
                "bits != 0"
            ),
            frontier_depth,
        )
        bitmap_batches.append(
            state.filter(col("depth") > frontier_depth - stride.length)
        )
        if not metrics["longest"]:
            break
    return union_all(bitmap_batches).select(
        "target", "source_class", "depth", bit_count("bits").alias("size")
    )


def _distances_from_hubs(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Return each ``target`` reachable from a hub, with its hub distances (``legs``) and their hash (``class``)."""
    start_nodes = _in_both_directions(hubs).selectExpr(
        "target AS source", "target", "0 AS depth", "int(NULL) AS max_depth"
    )
    paths = union_all(
        [start_nodes, paths_from(_edges_in_both_directions(edges), start_nodes)]
    )
    distances = sort_array(
        collect_list(struct(col("source.node").alias("hub"), col("depth").alias("leg")))
    )
    return (
        paths.groupBy("target")
        .agg(distances.alias("legs"))
        .withColumn("class", xxhash64("legs"))
    )


def _with_paths_through_hubs(
    hub_free_counts: DataFrame, from_hubs: DataFrame, to_hubs: DataFrame
) -> DataFrame:
    """Combine ``hub_free_counts`` with paths through hubs to get the ``size`` per ``target`` and shortest ``depth``."""

    def summarize_classes(distances: DataFrame, endpoint: str) -> DataFrame:
        class_counts = distances.groupBy("target.upstream", "class", "legs").count()
        exploded = class_counts.select("upstream", "class", "count", inline("legs"))
        return exploded.toDF(
            "upstream", f"{endpoint}_class", f"{endpoint}s", "hub", f"{endpoint}_leg"
        )

    class_distances = materialize(
        grid_join(
            summarize_classes(to_hubs, "source"),
            summarize_classes(from_hubs, "target").withColumnRenamed("upstream", "way"),
            "hub",
        )
        .filter("upstream = way")
        .groupBy("upstream", "source_class", "target_class", "sources")
        .agg(F.min(col("source_leg") + col("target_leg")).alias("hub_depth"))
    )
    targets = from_hubs.selectExpr("target", "target.upstream", "class AS target_class")
    per_class = class_distances.groupBy(
        "upstream", "target_class", col("hub_depth").alias("depth")
    )
    via_hub_counts = targets.join(
        materialize(per_class.agg(F.sum("sources").alias("size"))),
        ["upstream", "target_class"],
    )
    # Nodes that also reach a target without a hub are counted once, at the smaller of the two depths.
    correction_sql = "inline(array((least(depth, hub_depth) AS depth, size), (hub_depth AS depth, -size AS size)))"
    corrections = (
        hub_free_counts.join(targets, "target", "left")
        .join(class_distances, ["upstream", "source_class", "target_class"], "left")
        .selectExpr("target", correction_sql)
    )
    sizes = (
        union_all([via_hub_counts, corrections])
        .groupBy("target", "depth")
        .agg(F.sum("size").alias("size"))
    )
    return sizes.filter("size > 0")


def _in_both_directions(nodes: DataFrame) -> DataFrame:
    """Explode each node into two ``target`` keys, one for its upstream set and one for its downstream set."""
    return nodes.withColumn(
        "target",
        explode(expr("array((node, true AS upstream), (node, false AS upstream))")),
    )


def _edges_in_both_directions(edges: DataFrame) -> DataFrame:
    def orient_edges(endpoints: list[str], upstream: bool) -> DataFrame:
        return edges.selectExpr(
            *[f"({endpoint} AS node, {upstream} AS upstream)" for endpoint in endpoints]
        ).toDF(*ENDPOINT_COLUMNS)

    return orient_edges(ENDPOINT_COLUMNS, True).union(
        orient_edges(ENDPOINT_COLUMNS[::-1], False)
    )


def _summarize_reach(state: DataFrame) -> DataFrame:
    """Summarize the reachable sets per node, subtracting 1 because each set includes the node itself."""
    is_upstream = col("target.upstream")
    return state.groupBy(col("target.node").alias("node")).agg(
        (F.sum(when(is_upstream, col("size"))) - 1).alias("upstream"),
        (F.sum(when(~is_upstream, col("size"))) - 1).alias("downstream"),
        F.max(when(~is_upstream, col("depth"))).alias("max_depth"),
    )
