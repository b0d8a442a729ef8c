"""Dataset lineage traversal and security marking inheritance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, every, explode, lit, struct, when

from docketlake.operators.frames import join_null_safe, materialize, union_all
from docketlake.operators.graph import (
    ENDPOINT_COLUMNS,
    paths_from,
    shortest_paths,
    propagate_min_label,
)
from docketlake.operators.pairing import grid_join
from docketlake.plans.governance.compliance import get_marking_levels
from docketlake.sources.tables import Tables

UPSTREAM = "upstream"
DOWNSTREAM = "downstream"
BOTH = "both"

_EDGE_COLUMNS = ["upstream_dataset_id", "downstream_dataset_id"]


def _get_edges(tables: Tables, *, upstream: bool = False) -> DataFrame:
    return (
        tables["dataset_lineage"]
        .select(_EDGE_COLUMNS[::-1] if upstream else _EDGE_COLUMNS)
        .toDF(*ENDPOINT_COLUMNS)
    )


def compute_lineage_closure(tables: Tables) -> DataFrame:
    """Return the transitive closure of the lineage graph, with the shortest path length for each dataset pair."""
    return shortest_paths(_get_edges(tables)).toDF(*_EDGE_COLUMNS, "depth")


def trace_lineage(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return the datasets upstream or downstream of each request's ``dataset_id``, up to its optional ``max_depth``.

    Direction ``both`` runs the two traces independently; an unknown direction returns no rows.
    Each start dataset is traversed once per direction, to the maximum depth across all of its requests.
    """
    directions = when(col("direction") == BOTH, lit([UPSTREAM, DOWNSTREAM])).otherwise(
        array("direction")
    )
    traces = (
        requests.filter(
            "dataset_id IS NOT NULL AND (max_depth IS NULL OR max_depth >= 1)"
        )
        .withColumn("direction", explode(directions))
        .select(
            "request_id", struct("direction", "dataset_id").alias("source"), "max_depth"
        )
    )
    edges = union_all(
        _get_edges(tables, upstream=direction == UPSTREAM)
        .dropna()
        .selectExpr(
            *[
                f"('{direction}' AS direction, {endpoint} AS dataset_id) AS {endpoint}"
                for endpoint in ENDPOINT_COLUMNS
            ]
        )
        for direction in (UPSTREAM, DOWNSTREAM)
    )
    depth_limit = when(every(col("max_depth").isNotNull()), F.max("max_depth")).alias(
        "max_depth"
    )
    paths = paths_from(edges, traces.groupBy("source").agg(depth_limit)).withColumn(
        "level", struct("source", "depth")
    )
    # Join each request only to levels within its max_depth, so shallow requests don't fan out over deeper paths.
    request_levels = join_null_safe(
        traces, paths.select("source", "level").distinct(), ["source"]
    )
    request_levels = materialize(
        request_levels.filter("max_depth IS NULL OR level.depth <= max_depth").select(
            "request_id", "level"
        )
    )
    return grid_join(request_levels, paths, "level").selectExpr(
        "request_id", "source.dataset_id AS start_dataset_id", "target.*", "depth"
    )


def compute_inherited_markings(tables: Tables) -> DataFrame:
    """Return each dataset's own and effective security levels, and the upstream source of any inherited level."""
    datasets = tables["dataset"].select("dataset_id")
    edges = _get_edges(tables)
    for endpoint in ENDPOINT_COLUMNS:
        edges = edges.join(datasets.toDF(endpoint), endpoint, "left_semi")
    marking_levels = get_marking_levels(tables).filter(col("level") > 0)
    own_levels = materialize(
        marking_levels.groupBy("dataset_id").agg(F.max("level").alias("own_level"))
    )
    initial_labels = own_levels.selectExpr(
        "dataset_id AS node",
        "struct(-own_level AS rank, dataset_id AS origin) AS label",
    )
    effective_levels = propagate_min_label(edges, initial_labels).selectExpr(
        "node AS dataset_id", "-label.rank AS effective_level", "label.origin"
    )
    return (
        datasets.join(own_levels, "dataset_id", "left")
        .join(effective_levels, "dataset_id", "left")
        .fillna(0)
        .withColumn("under_marked", col("effective_level") > col("own_level"))
        .withColumn("inherited_from", when(col("under_marked"), col("origin")))
        .drop("origin")
    )
