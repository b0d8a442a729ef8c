"""Curation stages exposed as named views, so analysts can trace a row through the pipeline.

The views are lazy and not materialized. Building the final tables from them would scan the landing
table once per branch, so those tables are built separately with the same rules in a single pass.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from docketlake.functions.text import null_if_missing
from docketlake.operators.frames import constant_table, union_all
from docketlake.plans.court import cleaning, parties, routing
from docketlake.sources.tables import Tables


class Stage(NamedTuple):
    name: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]


def _chain_stages(
    start: str, **transforms: Callable[[DataFrame], DataFrame]
) -> list[Stage]:
    """Build a chain of stages from ``start``, each reading the output of the previous one."""
    return [
        Stage(name, (upstream,), transforms[name])
        for upstream, name in zip([start, *transforms], transforms)
    ]


def _make_filter(condition: Callable[[], Column]) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.filter(condition())


def _nullify_placeholders(rows: DataFrame) -> DataFrame:
    return cleaning.nullify_placeholders(rows, keep_empty=True)


def _select_distinct_cases(rows: DataFrame) -> DataFrame:
    return (
        cleaning.with_row_id(rows)
        .select(*cleaning.case_columns(keep_empty=True))
        .distinct()
    )


def _build_party_stages(
    start: str, side: str, prefix: str, output_stage: str
) -> list[Stage]:
    def parse(rows: DataFrame) -> DataFrame:
        rows_with_json = cleaning.with_row_id(rows).filter(
            null_if_missing(side, keep_empty=True).isNotNull()
        )
        return parties.parse_parties(rows_with_json, side, ["row_id"])

    def flatten(rows: DataFrame) -> DataFrame:
        return parties.flatten_party_struct(rows).drop("position")

    return _chain_stages(
        start,
        **{
            f"{prefix}_json": parse,
            f"{prefix}_array": parties.explode_parties,
            output_stage: flatten,
        },
    )


def _union(*frames: DataFrame) -> DataFrame:
    return union_all(frames)


INPUT_TABLES = ("source_data", "case_types")
_REMAINING_CIVIL_STAGE = "vw_catch_the_remaining_civil_cases"

# Stages are listed in topological order. Analysts' saved queries depend on these names.
STAGES = [
    Stage("vw_label_cases", INPUT_TABLES, routing.label_rows),
    *_chain_stages(
        "vw_label_cases",
        vw_limit_by_subtype=_make_filter(routing.is_target),
        vw_real_nulls=_nullify_placeholders,
        vw_drop_extras=_make_filter(lambda: ~routing.is_excluded()),
        vw_case_table=_select_distinct_cases,
    ),
    *_build_party_stages(
        "vw_drop_extras", "defendant", "vw_defendant", "vw_unpack_defendant_json"
    ),
    *_build_party_stages(
        "vw_drop_extras", "plaintiff", "vw_plaintiff", "vw_unpack_plaintiff_json"
    ),
    *_chain_stages(
        "vw_label_cases",
        vw_save_off_the_non_civil=_make_filter(lambda: ~routing.is_target()),
        vw_fix_the_nulls_here_too=_nullify_placeholders,
        vw_catch_the_remaining_civil_cases=_make_filter(routing.is_civil_in_capitals),
        vw_extra_case=_select_distinct_cases,
    ),
    *_build_party_stages(
        _REMAINING_CIVIL_STAGE,
        "defendant",
        "vw_extra_defendant",
        "vw_unpack_extra_defendants",
    ),
    *_build_party_stages(
        _REMAINING_CIVIL_STAGE,
        "plaintiff",
        "vw_extra_plaintiff",
        "vw_unpack_extra_plaintiffs",
    ),
    *_chain_stages(
        "vw_fix_the_nulls_here_too",
        vw_remaining_civil_cases_2=_make_filter(
            lambda: routing.is_civil() & ~routing.is_civil_in_capitals()
        ),
        vw_extra_case_2=_select_distinct_cases,
    ),
    Stage(
        "vw_all_cases", ("vw_case_table", "vw_extra_case", "vw_extra_case_2"), _union
    ),
    Stage(
        "vw_all_defendants",
        ("vw_unpack_defendant_json", "vw_unpack_extra_defendants"),
        _union,
    ),
    Stage(
        "vw_all_plaintiffs",
        ("vw_unpack_plaintiff_json", "vw_unpack_extra_plaintiffs"),
        _union,
    ),
]

# Maps each final table to the stage that produces the same rows.
FINAL_STAGES = {
    "final_cases": "vw_all_cases",
    "final_defendants": "vw_all_defendants",
    "final_plaintiffs": "vw_all_plaintiffs",
}


def build_stages(tables: Tables) -> dict[str, DataFrame]:
    """Return the DataFrame for every stage, keyed by stage name."""
    frames = {name: tables[name] for name in INPUT_TABLES}
    for stage in STAGES:
        frames[stage.name] = stage.build(*[frames[name] for name in stage.inputs])
    return {stage.name: frames[stage.name] for stage in STAGES}


def register_stages(tables: Tables) -> dict[str, DataFrame]:
    """Register every stage as a temporary view in the session."""
    frames = build_stages(tables)
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return frames


def stage_lineage(spark: SparkSession) -> DataFrame:
    """Return the lineage edges from the input tables through the stages to the final tables."""
    edges = [(source, stage.name) for stage in STAGES for source in stage.inputs]
    edges += [(stage, table) for table, stage in FINAL_STAGES.items()]
    return constant_table(spark, edges, "source string, target string")
