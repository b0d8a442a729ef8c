"""Entry points for the catalog jobs and reports, which run against a directory of tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from docketlake.functions.hashing import sample_bucket
from docketlake.operators import profiling
from docketlake.operators.frames import union_all
from docketlake.operators.sampling import sample_percent
from docketlake.plans import AS_OF
from docketlake.plans.catalog import (
    inventory,
    learning,
    lineage,
    lineage_refresh,
    refresh,
    sensitivity,
    usage,
)
from docketlake.plans.court import curation, verification
from docketlake.plans.governance.model import get_all_distributions
from docketlake.sources.schemas import RECORD_COLUMNS, ROW_KEYS
from docketlake.sources.warehouse import Warehouse, open_tables

_COUNT_COLUMNS = ["row_count", "null_count", "distinct_count"]


def _read_latest_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.latest_crawl(open_tables(spark, data_dir)["catalog_inventory"])


def _read_query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir)["query_log"]


def refresh_court_catalog(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Rebuild the final tables, run the court catalog job and return each column's profile and tag."""
    warehouse = Warehouse.scratch(spark, data_dir)
    curation.replace_final_tables(warehouse)
    return (
        refresh.refresh_court(warehouse, now)
        .join(warehouse["column_tags"], inventory.COLUMN_KEY, "left")
        .fillna({"tag": sensitivity.NOT_SENSITIVE})
        .selectExpr(
            "asset AS table_name",
            "column_name",
            "sample_percent",
            *_COUNT_COLUMNS,
            "tag",
        )
        .withColumnRenamed("row_count", "sampled_rows")
    )


def refresh_governance_view_catalog(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the catalog job for the governance views and return each column's profile."""
    profiles = refresh.refresh_governance_views(Warehouse.scratch(spark, data_dir), now)
    return profiles.selectExpr(
        "asset AS view_name", "column_name", "position", *_COUNT_COLUMNS
    )


def refresh_governance_table_catalog(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the catalog job for the governance tables and return each column's profile per ``kind``."""
    profiles = refresh.refresh_governance_tables(
        Warehouse.scratch(spark, data_dir), now
    )
    return profiles.selectExpr(
        "asset AS table_name",
        "kind",
        "column_name",
        *_COUNT_COLUMNS,
        "min_length",
        "max_length",
    )


def select_catalog_assets(
    spark: SparkSession,
    data_dir: str,
    filters: Mapping[str, inventory.AssetFilter] = inventory.JOB_FILTERS,
) -> DataFrame:
    """Return the tables and views in the latest crawl that match each catalog job's filter."""
    return inventory.select_assets(_read_latest_crawl(spark, data_dir), filters)


def sync_catalog(
    spark: SparkSession, data_dir: str, mark_deleted: bool = False
) -> DataFrame:
    """Store the earlier crawls, upsert the latest and return every column with its change type."""
    warehouse = Warehouse.scratch(spark, data_dir)
    crawls = warehouse["catalog_inventory"]
    inventory.sync_crawls(warehouse, inventory.earlier_crawls(crawls))
    return inventory.sync_crawls(
        warehouse, inventory.latest_crawl(crawls), mark_deleted=mark_deleted
    ).drop("table_kind")


def check_required_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each crawled database has the five tables produced by a completed court load."""
    return inventory.find_missing_tables(
        _read_latest_crawl(spark, data_dir),
        "court",
        list(verification.ROW_COUNT_THRESHOLDS),
    )


def classify_sensitive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each crawled column with a PII type based on its name and sample values."""
    return sensitivity.classify_columns(_read_latest_crawl(spark, data_dir))


def learn_column_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each crawled column's PII type with a classifier trained on data stewards' tags."""
    return learning.predict_tags(_read_latest_crawl(spark, data_dir))


def sample_source_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic sample of the landing table that the court catalog job profiles."""
    key, percent = refresh.COURT_SAMPLES["source_data"]
    sample = sample_percent(open_tables(spark, data_dir)["source_data"], key, percent)
    return sample.select(
        key, sample_bucket(key).alias("bucket"), *sample.drop(key).columns
    )


def sample_example_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a deterministic sample of 50 example rows from each keyed table and return their keys."""
    warehouse = Warehouse.scratch(spark, data_dir)
    assets = [
        refresh.Asset(name, warehouse[name], key)
        for name, key in ROW_KEYS.items()
        if name in warehouse
    ]
    example_tables = warehouse.write(**refresh.build_example_writes(assets))
    return union_all(
        warehouse[table].select(
            lit(asset.name).alias("table_name"),
            "position",
            col(asset.key).cast("string").alias("row_key"),
        )
        for asset, table in zip(assets, example_tables, strict=True)
    )


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of every text column in the landing table."""
    return profiling.text_profile(
        open_tables(spark, data_dir)["source_data"].select(*RECORD_COLUMNS)
    )


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and length quartiles for every text column in the landing table."""
    return profiling.approx_text_profile(
        open_tables(spark, data_dir)["source_data"].select(*RECORD_COLUMNS)
    )


def profile_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean, standard deviation and exact quartiles of every numeric measure column."""
    tables = open_tables(spark, data_dir)
    return profiling.integer_profile(
        {
            "file_load_metadata": tables["file_load_metadata"].select(
                "file_size_bytes", "rows_loaded"
            ),
            "case_types": tables["case_types"].select("case_count"),
            "query_log": tables["query_log"].select("duration_ms", "rows_returned"),
            "distribution": get_all_distributions(tables).select("size_bytes"),
        }
    )


def table_usage(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Rank tables by usage in the last 7 days."""
    return usage.rank_assets_by_usage(_read_query_log(spark, data_dir), now)


def approx_table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's read count, approximate user count and query duration percentiles over the whole log."""
    return usage.estimate_usage(_read_query_log(spark, data_dir))


def sensitive_table_readers(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the users who read tables containing PII in the last 30 days."""
    return usage.find_sensitive_asset_readers(
        _read_latest_crawl(spark, data_dir), _read_query_log(spark, data_dir), now
    )


def unused_assets(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the crawled tables and views with no reads in the last 30 days."""
    crawl = _read_latest_crawl(spark, data_dir)
    return usage.find_unread_assets(
        crawl, lineage.view_edges(crawl), _read_query_log(spark, data_dir), now
    )


def lineage_from_query_log(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Derive table-level lineage from the statements of the last 30 days."""
    return lineage.log_edges(_read_query_log(spark, data_dir), now)


def asset_impact_analysis(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Store the combined view and query log lineage and return the impact of changing each asset."""
    crawl = _read_latest_crawl(spark, data_dir)
    edges = lineage.store_asset_lineage(
        Warehouse.scratch(spark), crawl, _read_query_log(spark, data_dir), now
    )
    return lineage.analyze_impact(crawl, edges)


def approx_asset_impact(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Estimate the impact of changing each asset using sketches, for lineage with a dense transitive closure."""
    crawl = _read_latest_crawl(spark, data_dir)
    edges = lineage.store_asset_lineage(
        Warehouse.scratch(spark), crawl, _read_query_log(spark, data_dir), now
    )
    return lineage.analyze_impact(crawl, edges, exact=False)


def refresh_catalog_lineage(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Upsert the view, query and procedure lineage of the court schemas and return all stored edges."""
    return lineage_refresh.refresh_lineage(Warehouse.scratch(spark, data_dir), now)


def trace_column_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each view column to its root source columns."""
    return lineage.column_origins(_read_latest_crawl(spark, data_dir))


def view_rebuild_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topological level of each table or view, so it can be rebuilt after its dependencies."""
    return lineage.rebuild_order(_read_latest_crawl(spark, data_dir))
