"""Daily jobs that register and profile the warehouse's own tables and views in the catalog.

Each step overwrites its previous output for the same assets, so a job can be retried at any point.
A job returns the stored profiles of its own assets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from docketlake.functions.dates import timestamp_literal
from docketlake.operators import profiling
from docketlake.operators.frames import constant_table, materialize, union_all
from docketlake.operators.sampling import DEFAULT_PERCENT, example_rows, sample_percent
from docketlake.plans.catalog import inventory, sensitivity
from docketlake.plans.court import stages
from docketlake.plans.governance import model, views
from docketlake.session import run_concurrently
from docketlake.sources.schemas import ROW_KEYS
from docketlake.sources.warehouse import Replace, ReplaceKeys, Warehouse

# The sampling key and sample percentage used to profile each court table.
COURT_SAMPLES = {
    "source_data": ("source_id", 50),
    "file_load_metadata": ("load_id", DEFAULT_PERCENT),
    "case_types": ("case_type", 80),
    "final_cases": ("row_id", 80),
    "final_defendants": ("row_id", 80),
    "final_plaintiffs": ("row_id", 80),
}


@dataclass(frozen=True)
class Asset:
    """A table or view to catalog. With ``by_kind``, it is profiled separately for each value of its ``kind`` column."""

    name: str
    rows: DataFrame
    key: str
    percent: int = 100
    table_kind: str = "table"
    by_kind: bool = False


def _as_view_assets(view_dfs: Mapping[str, DataFrame]) -> list[Asset]:
    return [
        Asset(name, df, df.columns[0], table_kind="view")
        for name, df in view_dfs.items()
    ]


def _build_column_metadata(assets: Sequence[Asset]) -> DataFrame:
    return constant_table(
        assets[0].rows.sparkSession,
        [
            (
                asset.name,
                field.name,
                position,
                field.dataType.simpleString(),
                asset.table_kind,
                asset.percent,
            )
            for asset in assets
            for position, field in enumerate(asset.rows.schema, start=1)
        ],
        "asset string, column_name string, position int, data_type string, table_kind string, sample_percent int",
    )


def _replace_by_asset(df: DataFrame, assets: Sequence[Asset]) -> ReplaceKeys:
    asset_names = constant_table(
        df.sparkSession, [(asset.name,) for asset in assets], "asset string"
    )
    return ReplaceKeys(df, ["asset"], keys=asset_names)


def register_assets(
    warehouse: Warehouse, assets: Sequence[Asset], now: datetime
) -> None:
    """Upsert the assets' columns into ``warehouse_catalog``. Missing columns are retained and not marked deleted."""
    today = timestamp_literal(now).cast("date")
    inventory.sync_crawls(
        warehouse,
        _build_column_metadata(assets).withColumn("crawled_on", today),
        "warehouse_catalog",
    )


def profile_assets(assets: Sequence[Asset], *, classify: bool = False) -> DataFrame:
    """Compute exact count and length metrics for every column of the assets' samples in a single aggregation.

    With ``classify``, also count PII pattern matches, evaluating each distinct value once.
    """

    def unpivot_sample(asset: Asset) -> DataFrame:
        sample = sample_percent(asset.rows, asset.key, asset.percent)
        kind = col("kind") if asset.by_kind else lit(None).cast("string")
        unpivoted = profiling.unpivot_columns(sample, ["kind"] if asset.by_kind else [])
        return unpivoted.select(
            lit(asset.name).alias("asset"), kind.alias("kind"), "column_name", "value"
        )

    counts = profiling.count_metrics()
    lengths = profiling.length_metrics()
    if classify:
        counts |= sensitivity.match_count_metrics(
            lambda predicate: profiling.count_rows_where(predicate(col("value")))
        )
    metrics = profiling.aggregate_column_metrics(
        profiling.value_counts(union_all(map(unpivot_sample, assets))), counts | lengths
    )
    return (
        _build_column_metadata(assets)
        .join(metrics, inventory.COLUMN_KEY, "left")
        .filter(
            col("kind").isNotNull()
            | ~col("asset").isin([asset.name for asset in assets if asset.by_kind])
        )
        .fillna(0, list(counts))
        .withColumns(
            {name: when(col("data_type") == "string", col(name)) for name in lengths}
        )
    )


def build_example_writes(assets: Sequence[Asset]) -> dict[str, Replace]:
    """Build the writes that store each asset's example rows in the table ``examples_<asset>``."""
    tasks = {
        f"examples_{asset.name}": partial(example_rows, asset.rows, asset.key)
        for asset in assets
    }
    return {
        table: Replace(df)
        for table, df in run_concurrently(assets[0].rows.sparkSession, tasks).items()
    }


def refresh_court(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Register the court tables and stages, profile samples, record lineage and classify the columns."""
    tables = [
        Asset(name, warehouse[name], key, percent)
        for name, (key, percent) in COURT_SAMPLES.items()
    ]
    register_assets(
        warehouse, [*tables, *_as_view_assets(stages.build_stages(warehouse))], now
    )

    profiles = sensitivity.with_tag(materialize(profile_assets(tables, classify=True)))
    warehouse.write(
        column_profiles=_replace_by_asset(
            profiles.drop("value_count", "tag", "match_rate"), tables
        )
    )
    warehouse.write(stage_lineage=Replace(stages.stage_lineage(warehouse.spark)))
    tags = profiles.filter(col("data_type") == "string").select(
        *inventory.COLUMN_KEY, "tag", "match_rate"
    )
    warehouse.write(
        column_tags=_replace_by_asset(tags, tables), **build_example_writes(tables)
    )
    return _read_stored_profiles(warehouse, tables)


def refresh_governance_views(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Create the four governance views, register them in the catalog and profile them without sampling.

    A permissible use's condition list is unbounded, so profiles and example rows use its length and digest instead.
    """
    view_dfs = views.register_views(warehouse)
    register_assets(warehouse, _as_view_assets(view_dfs), now)
    return _refresh_profiles(
        warehouse,
        _as_view_assets(
            view_dfs | {"vw_permissible_use": views.get_uses_with_digests(warehouse)}
        ),
    )


def refresh_governance_tables(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Register the governance tables and profile them without sampling, grouped by ``kind`` where present."""
    table_dfs = {
        name: warehouse[name]
        for name in (model.ENTITY, model.LINK, model.AUDIT, "dataset_lineage")
    }
    table_dfs["dataset"] = warehouse["dataset"].drop("distributions")
    table_dfs["distribution"] = model.get_all_distributions(warehouse).drop(
        "dataset_id"
    )
    assets = [
        Asset(name, df, ROW_KEYS[name], by_kind="kind" in df.columns)
        for name, df in table_dfs.items()
    ]
    register_assets(warehouse, assets, now)
    return _refresh_profiles(warehouse, assets)


def _refresh_profiles(warehouse: Warehouse, assets: Sequence[Asset]) -> DataFrame:
    warehouse.write(
        column_profiles=_replace_by_asset(profile_assets(assets), assets),
        **build_example_writes(assets),
    )
    return _read_stored_profiles(warehouse, assets)


def _read_stored_profiles(warehouse: Warehouse, assets: Sequence[Asset]) -> DataFrame:
    return warehouse["column_profiles"].filter(
        col("asset").isin([asset.name for asset in assets])
    )
