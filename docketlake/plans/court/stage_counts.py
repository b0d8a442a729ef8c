"""Row counts for each curation stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, count_if, lit, when

from docketlake.functions.text import null_if_missing
from docketlake.operators.frames import constant_table
from docketlake.operators.json_columns import with_json_elements
from docketlake.plans.court import cleaning, parties, routing, stages
from docketlake.session import run_concurrently
from docketlake.sources.tables import Tables
from docketlake.sources.warehouse import Replace, Warehouse

# Each branch's row stage, case stage and party stage name prefix.
_ROW_STAGES = {
    "A": "vw_drop_extras",
    "B1": "vw_catch_the_remaining_civil_cases",
    "B2": "vw_remaining_civil_cases_2",
}
_CASE_STAGES = {"A": "vw_case_table", "B1": "vw_extra_case", "B2": "vw_extra_case_2"}
_PARTY_PREFIXES = {"A": "vw_", "B1": "vw_extra_"}


def count_stages(tables: Tables) -> dict[str, int]:
    """Count the rows in every stage and final table, scanning the landing table twice instead of once per stage."""
    routed = routing.route_rows(tables["source_data"], tables["case_types"])
    results = run_concurrently(
        routed.sparkSession,
        {
            "rows": _count_row_stages(routed).first,
            "cases": _count_case_stages(routed).first,
        },
    )
    counts = results["rows"].asDict() | results["cases"].asDict()
    # The remaining stages preserve the total row count of their inputs.
    for stage in stages.STAGES:
        if stage.name not in counts:
            counts[stage.name] = sum(counts[name] for name in stage.inputs)
    return counts | {
        table: counts[stage] for table, stage in stages.FINAL_STAGES.items()
    }


def record_lineage(warehouse: Warehouse) -> DataFrame:
    """Register the stage views and overwrite ``counted_stage_lineage`` with their edges and target row counts."""
    stages.register_stages(warehouse)
    counts = constant_table(
        warehouse.spark,
        count_stages(warehouse).items(),
        "target string, target_rows bigint",
    )
    edges = (
        stages.stage_lineage(warehouse.spark)
        .join(counts, "target")
        .select("source", "target", "target_rows")
    )
    warehouse.write(counted_stage_lineage=Replace(edges))
    return warehouse["counted_stage_lineage"]


def _count_row_stages(routed: DataFrame) -> DataFrame:
    count_exprs = {
        "vw_label_cases": count("*"),
        "vw_limit_by_subtype": count_if(routing.is_target()),
        "vw_save_off_the_non_civil": count_if(~routing.is_target()),
        **{
            stage: count_if(col("branch") == branch)
            for branch, stage in _ROW_STAGES.items()
        },
    }
    has_parties = col("branch").isin(*_PARTY_PREFIXES) & ~cleaning.has_bad_id()
    for side in parties.SIDES:
        routed = routed.withColumn(
            side, when(has_parties, null_if_missing(side, keep_empty=True))
        )
        routed = with_json_elements(routed, f"{side}s", side).withColumn(
            f"{side}s", array_size(f"{side}s")
        )
        for branch, prefix in _PARTY_PREFIXES.items():
            in_branch = col("branch") == branch
            count_exprs[f"{prefix}{side}_json"] = count(when(in_branch, col(side)))
            count_exprs[f"{prefix}{side}_array"] = coalesce(
                F.sum(when(in_branch, col(f"{side}s"))), lit(0)
            )
    return routed.agg(*[expr.alias(stage) for stage, expr in count_exprs.items()])


def _count_case_stages(routed: DataFrame) -> DataFrame:
    case_rows = cleaning.with_row_id(routed).filter(col("branch").isin(*_CASE_STAGES))
    distinct_cases = case_rows.select(
        "branch", *cleaning.case_columns(keep_empty=True)
    ).distinct()
    return distinct_cases.agg(
        *[
            count_if(col("branch") == branch).alias(stage)
            for branch, stage in _CASE_STAGES.items()
        ]
    )
