"""Database crawls and the stored catalog that they are merged into.

An *asset* is a table or view, named ``database.schema.table``. A crawl has one row per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    collect_set,
    concat_ws,
    explode,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from docketlake.functions.text import any_of
from docketlake.operators.frames import join_null_safe
from docketlake.sources.warehouse import Replace, Warehouse

COLUMN_KEY = ["asset", "column_name"]


@dataclass(frozen=True)
class AssetFilter:
    """Selects assets whose database, schema and name each match a regex. An empty pattern matches everything."""

    schemas: Sequence[str]
    names: Sequence[str] = ("",)
    tables: bool = True
    views: bool = True
    databases: Sequence[str] = ("",)

    def has_place(self) -> Column:
        """Return whether an asset matches the database and schema patterns, regardless of its name and kind."""
        in_database = any_of(
            col("database_name").rlike(pattern) for pattern in self.databases
        )
        return in_database & any_of(
            col("schema_name").rlike(pattern) for pattern in self.schemas
        )

    def matches(self) -> Column:
        kinds = [
            kind
            for kind, is_included in {"table": self.tables, "view": self.views}.items()
            if is_included
        ]
        return (
            col("table_kind").isin(kinds)
            & self.has_place()
            & any_of(col("table_name").rlike(pattern) for pattern in self.names)
        )


# The asset filter that each daily catalog job applies to a crawl.
JOB_FILTERS = {
    "court": AssetFilter([r"\Acourt\z"]),
    "governance_tables": AssetFilter(
        ["public"],
        """
        agency dataset distribution tag policy permissible_use security_marking governance_role person
        role_assignment decision_log data_access_request glossary_term
        """.split(),
        views=False,
    ),
    "governance_views": AssetFilter(
        ["public"],
        [
            "vw_catalog_dataset",
            "vw_permissible_use",
            "vw_governance_assignments",
            "vw_data_access_request",
        ],
        tables=False,
    ),
}


def with_asset(inventory: DataFrame) -> DataFrame:
    """Add the fully qualified table name as the ``asset`` column."""
    return inventory.withColumn(
        "asset", concat_ws(".", "database_name", "schema_name", "table_name")
    )


def _latest_crawl_date(inventory: DataFrame) -> Column:
    return inventory.select(F.max("crawled_on")).scalar()


def latest_crawl(inventory: DataFrame) -> DataFrame:
    """Return the rows of the latest crawl, with an ``asset`` column."""
    return with_asset(
        inventory.filter(col("crawled_on") == _latest_crawl_date(inventory))
    )


def earlier_crawls(inventory: DataFrame) -> DataFrame:
    """Return the rows of all crawls before the latest, with an ``asset`` column."""
    return with_asset(
        inventory.filter(col("crawled_on") < _latest_crawl_date(inventory))
    )


def select_assets(
    crawl: DataFrame, filters: Mapping[str, AssetFilter] = JOB_FILTERS
) -> DataFrame:
    """Return the assets that match each job's filter, with their column counts."""
    assets = crawl.groupBy(
        "asset", "database_name", "schema_name", "table_name", "table_kind"
    ).count()
    matching_jobs = array_compact(
        array(*[when(job_filter.matches(), job) for job, job_filter in filters.items()])
    )
    job_assets = assets.withColumn("job", explode(matching_jobs))
    return job_assets.groupBy("job", "asset", "table_kind").agg(
        F.sum("count").alias("column_count")
    )


def find_missing_tables(
    crawl: DataFrame, schema: str, required_tables: Sequence[str]
) -> DataFrame:
    """For each database, count the required tables found in ``schema`` and list the missing ones."""
    is_required = (col("schema_name") == schema) & col("table_name").isin(
        *required_tables
    )
    found = collect_set(when(is_required, col("table_name")))
    summary = crawl.groupBy("database_name").agg(
        size(found).alias("found"),
        sort_array(array_except(lit(list(required_tables)), found)).alias("missing"),
    )
    return summary.withColumn(
        "status", when(size("missing") == 0, "pass").otherwise("fail")
    )


def merge_crawls(
    stored_catalog: DataFrame, crawls: DataFrame, *, mark_deleted: bool = False
) -> DataFrame:
    """Merge one or more crawls into the catalog, adding each column's ``change`` and ``previous_type``.

    Rows are never dropped. With ``mark_deleted``, columns of assets absent from the crawls are soft-deleted.
    """
    incoming = crawls.groupBy(*COLUMN_KEY).agg(
        F.min("crawled_on").alias("first_crawled"),
        F.max(
            struct(col("crawled_on").alias("last_seen"), "table_kind", "data_type")
        ).alias("crawled"),
    )
    existing = stored_catalog.select(
        *COLUMN_KEY,
        "first_seen",
        struct("last_seen", "table_kind", "data_type").alias("stored"),
    )
    joined = existing.join(incoming, COLUMN_KEY, "full")
    is_deleted = lit(False)
    if mark_deleted:
        crawled_assets = crawls.select(
            "asset", lit(True).alias("is_present")
        ).distinct()
        joined = join_null_safe(joined, crawled_assets, ["asset"], "left")
        is_deleted = col("is_present").isNull()
    is_stale = col("crawled").isNull() | (
        col("crawled.last_seen") < col("stored.last_seen")
    )
    change_type = (
        when(col("stored").isNull(), "added")
        .when(col("crawled").isNull(), "missing")
        .when(col("newest.data_type") != col("stored.data_type"), "changed")
        .otherwise("unchanged")
    )
    return joined.withColumn(
        "newest", when(is_stale, col("stored")).otherwise(col("crawled"))
    ).select(
        *COLUMN_KEY,
        change_type.alias("change"),
        "newest.table_kind",
        "newest.data_type",
        col("stored.data_type").alias("previous_type"),
        least("first_seen", "first_crawled").alias("first_seen"),
        "newest.last_seen",
        is_deleted.alias("marked_deleted"),
    )


def sync_crawls(
    warehouse: Warehouse,
    crawls: DataFrame,
    catalog_table: str = "crawled_catalog",
    *,
    mark_deleted: bool = False,
) -> DataFrame:
    """Idempotently upsert crawls into ``catalog_table`` and return the merged rows with their change types."""
    merged = merge_crawls(warehouse[catalog_table], crawls, mark_deleted=mark_deleted)
    warehouse.write(**{catalog_table: Replace(merged)})
    return merged
