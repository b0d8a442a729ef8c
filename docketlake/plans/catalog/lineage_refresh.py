"""Maintain ``catalog_lineage``, the history of all lineage edges observed for each catalog job's assets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    when,
)

from docketlake.operators.frames import materialize, union_all
from docketlake.operators.graph import ENDPOINT_COLUMNS
from docketlake.plans.catalog import usage
from docketlake.plans.catalog.inventory import AssetFilter, with_asset
from docketlake.plans.catalog.lineage import LINEAGE_DAYS
from docketlake.sources.warehouse import Replace, Warehouse

VIEW, QUERY, PROCEDURE = ORIGINS = ("view", "query", "procedure")

LINEAGE_JOBS = {
    "court": AssetFilter([r"\Acourt\z"]),
    "central": AssetFilter([r"\Acourt\z"], databases=[r"\Acentral\z"]),
}


def refresh_lineage(
    warehouse: Warehouse,
    now: datetime,
    job_filters: Mapping[str, AssetFilter] = LINEAGE_JOBS,
    *,
    origins: Sequence[str] = ORIGINS,
    replace_views: bool = False,
) -> DataFrame:
    """Upsert edges with an endpoint in each job's databases and schemas into ``catalog_lineage``, and return it.

    Only edges of the given ``origins`` are collected. Stored edges are retained, including a view's former
    sources, unless ``replace_views`` drops the view edges that these jobs stored previously.
    """
    crawls = with_asset(warehouse["catalog_inventory"])
    observations = _edge_observations(crawls, warehouse["query_log"], now).filter(
        col("origin").isin(list(origins))
    )
    edges = observations.groupBy(*ENDPOINT_COLUMNS, "origin").agg(
        F.min("day").alias("first_seen"), F.max("day").alias("last_seen")
    )
    stored_edges = warehouse["catalog_lineage"].withColumnRenamed(
        "scope", "stored_scope"
    )
    if replace_views and VIEW in origins:
        stored_edges = stored_edges.filter(
            (col("origin") != VIEW) | ~col("job").isin(list(job_filters))
        )
    merged = (
        union_all([stored_edges, _assign_edges_to_jobs(edges, crawls, job_filters)])
        .groupBy("job", *ENDPOINT_COLUMNS, "origin")
        .agg(
            coalesce(F.max("scope"), F.max("stored_scope")).alias("scope"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    warehouse.write(catalog_lineage=Replace(merged))
    return warehouse["catalog_lineage"]


def _edge_observations(
    crawls: DataFrame, query_log: DataFrame, now: datetime
) -> DataFrame:
    """Return one row per occurrence of an edge in a crawl or recent statement, excluding self-loops."""
    view_edges = crawls.select(
        explode("derived_from.asset"), "asset", lit(VIEW), "crawled_on"
    )
    origin = when(col("statement_kind") == "call", PROCEDURE).otherwise(QUERY)
    log_edges = query_log.filter(usage.is_recent(now, LINEAGE_DAYS)).select(
        explode("tables_read"), "table_written", origin, col("executed_at").cast("date")
    )
    return (
        view_edges.union(log_edges)
        .toDF(*ENDPOINT_COLUMNS, "origin", "day")
        .filter("source != target")
    )


def _assign_edges_to_jobs(
    edges: DataFrame, crawls: DataFrame, job_filters: Mapping[str, AssetFilter]
) -> DataFrame:
    """Return each edge once per ``job`` covering either endpoint, with an internal, inbound or outbound ``scope``."""
    matching_jobs = array_compact(
        array(
            *[
                when(job_filter.has_place(), job)
                for job, job_filter in job_filters.items()
            ]
        )
    )
    asset_jobs = crawls.select("asset", explode(matching_jobs).alias("job"))
    asset_jobs = materialize(
        asset_jobs.groupBy("asset").agg(collect_set("job").alias("jobs"))
    )
    for endpoint in ENDPOINT_COLUMNS:
        edges = edges.join(
            asset_jobs.toDF(endpoint, f"{endpoint}_jobs"), endpoint, "left"
        )
        edges = edges.withColumn(
            f"{endpoint}_jobs", coalesce(f"{endpoint}_jobs", array())
        )
    has_source, has_target = (
        array_contains(f"{endpoint}_jobs", col("job")) for endpoint in ENDPOINT_COLUMNS
    )
    scope = (
        when(has_source & has_target, "internal")
        .when(has_target, "inbound")
        .otherwise("outbound")
    )
    return edges.withColumn(
        "job", explode(array_union("source_jobs", "target_jobs"))
    ).withColumn("scope", scope)
