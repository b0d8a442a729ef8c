"""Asset-level and column-level lineage, derived from view definitions and the query log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, struct, when

from docketlake.operators.frames import materialize, union_all
from docketlake.operators.graph import ENDPOINT_COLUMNS, dependency_levels, paths_from
from docketlake.operators.reach import approx_reach_summary, reach_summary
from docketlake.plans.catalog import usage
from docketlake.sources.warehouse import Replace, Warehouse

LINEAGE_DAYS = 30


def view_edges(crawl: DataFrame) -> DataFrame:
    """Return distinct edges from each asset to the assets that derive a column from it."""
    edges = crawl.select(
        explode("derived_from.asset").alias("source"), col("asset").alias("target")
    )
    return edges.dropna().distinct()


def log_edges(
    query_log: DataFrame, now: datetime, lookback_days: int = LINEAGE_DAYS
) -> DataFrame:
    """Return one edge per pair of tables read and written by a recent statement, excluding self-loops."""
    recent_writes = query_log.filter(
        usage.is_recent(now, lookback_days) & col("table_written").isNotNull()
    )
    return (
        usage.explode_asset_reads(
            usage.deduplicate_log_entries(recent_writes, "table_written", "executed_at")
        )
        .filter(col("asset") != col("table_written"))
        .groupBy(col("asset").alias("source"), col("table_written").alias("target"))
        .agg(
            count("*").alias("queries"),
            F.min("executed_at").alias("first_seen"),
            F.max("executed_at").alias("last_seen"),
        )
    )


def store_asset_lineage(
    warehouse: Warehouse, crawl: DataFrame, query_log: DataFrame, now: datetime
) -> DataFrame:
    """Overwrite ``asset_lineage`` with the view and query log edges, labeled by ``origin``, and return it."""
    edges_by_origin = {"view": view_edges(crawl), "log": log_edges(query_log, now)}
    merged = union_all(
        edges.select(*ENDPOINT_COLUMNS, lit(origin).alias("origin"))
        for origin, edges in edges_by_origin.items()
    )
    warehouse.write(asset_lineage=Replace(merged))
    return warehouse["asset_lineage"]


def analyze_impact(
    crawl: DataFrame, edges: DataFrame, *, exact: bool = True
) -> DataFrame:
    """Return upstream and downstream counts and the maximum depth for each asset in the crawl or lineage graph."""
    summary = reach_summary(edges) if exact else approx_reach_summary(edges)
    reachability = summary.toDF(
        "asset", "upstream_assets", "downstream_assets", "max_depth"
    )
    crawled_assets = crawl.select("asset", lit(True).alias("in_catalog")).distinct()
    return crawled_assets.join(reachability, "asset", "full").fillna(0).fillna(False)


def column_origins(crawl: DataFrame) -> DataFrame:
    """Trace each derived column through any chain of views to its root columns, which have no sources."""
    sources = F.filter(
        "derived_from",
        lambda source: source["asset"].isNotNull() & source["column_name"].isNotNull(),
    )
    columns = materialize(
        crawl.select(
            struct("asset", "column_name").alias("target"), sources.alias("sources")
        )
    )
    edges = columns.select(explode("sources").alias("source"), "target")
    # Force sort-merge joins: column names compress so well that Spark would underestimate and broadcast the whole catalog.
    input_counts = columns.selectExpr(
        "target AS source", "coalesce(array_size(sources), 0) AS inputs"
    ).hint("merge")
    origins = materialize(
        edges.select("source")
        .distinct()
        .join(input_counts, "source", "left")
        .filter("nvl(inputs, 0) = 0")
    )
    paths = paths_from(edges, origins.withColumn("max_depth", lit(None).cast("int")))
    return paths.join(origins.hint("merge"), "source").selectExpr(
        "target.*",
        "source.asset AS origin_asset",
        "source.column_name AS origin_column",
        "depth",
        "inputs IS NOT NULL AS origin_exists",
    )


def rebuild_order(crawl: DataFrame) -> DataFrame:
    """Return each asset's topological ``level`` (rebuild ascending, drop descending); null in or downstream of a cycle."""
    assets = materialize(crawl.select("asset").distinct())
    dependencies = materialize(
        view_edges(crawl).join(assets, col("source") == col("asset"), "left")
    )
    is_crawled = col("asset").isNotNull()
    levels = dependency_levels(dependencies.filter(is_crawled))
    missing_input_counts = (
        dependencies.filter(~is_crawled).groupBy(col("target").alias("asset")).count()
    )
    return (
        assets.join(missing_input_counts, "asset", "left")
        .join(levels, col("asset") == col("node"), "left")
        .select(
            "asset",
            when(col("node").isNull(), 0).otherwise(col("level")).alias("level"),
            coalesce("count", lit(0)).cast("int").alias("missing_inputs"),
        )
    )
