"""Reconcile the incremental and final tables to show what migrating to the final tables would change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    lit,
    some,
    struct,
    when,
)

from docketlake.functions.text import any_of, null_if_missing
from docketlake.operators.frames import union_all
from docketlake.plans.court import cleaning
from docketlake.plans.court.curation import get_final_table
from docketlake.sources.tables import Tables

_COMPARED_COLUMNS = sorted(cleaning.CASE_COLUMNS.keys() - {"row_id"})


def compare_case_tables(tables: Tables) -> DataFrame:
    """Return each case id with its ``verdict``, changed columns and party counts.

    The verdict is ``same`` if any final row for the id matches the incremental row. The two tables
    handle ``''`` differently, so the comparison treats ``''``, ``NA`` and null as equivalent.
    """
    old = _select_comparison_struct(tables["cases"], "old")
    final = _select_comparison_struct(get_final_table(tables, "cases"), "final")
    change_flags = {
        name: ~col(f"final.{name}").eqNullSafe(col(f"old.{name}"))
        for name in _COMPARED_COLUMNS
    }
    changed_columns = array_compact(
        array(
            *[when(some(is_changed), name) for name, is_changed in change_flags.items()]
        )
    )
    has_old = count("old") > 0
    has_exact_match = some(~any_of(change_flags.values()))
    # Final cases can be heavily skewed by id. Spark splits skewed partitions in a left join, but not a full outer join.
    in_final = (
        final.join(old, "row_id", "left")
        .groupBy("row_id")
        .agg(
            when(~has_old, "only_final")
            .when(has_exact_match, "same")
            .otherwise("differs")
            .alias("verdict"),
            count("*").alias("final_rows"),
            when(has_old, changed_columns).alias("changed_columns"),
        )
    )
    only_old = old.join(final.select("row_id").distinct(), "row_id", "left_anti")
    verdicts = union_all(
        [in_final, only_old.select("row_id", lit("only_old").alias("verdict"))]
    )
    return verdicts.join(_count_parties_per_case(tables), "row_id", "left").fillna(0)


def _select_comparison_struct(cases: DataFrame, struct_name: str) -> DataFrame:
    fields = [
        col(column) if column == "file_date" else null_if_missing(column).alias(column)
        for column in _COMPARED_COLUMNS
    ]
    return cases.dropna(subset="row_id").select(
        "row_id", struct(*fields).alias(struct_name)
    )


def _count_parties_per_case(tables: Tables) -> DataFrame:
    sides = ("defendants", "plaintiffs")
    sources = {f"old_{side}": tables[side] for side in sides}
    sources |= {f"final_{side}": get_final_table(tables, side) for side in sides}
    tagged_parties = union_all(
        df.select("row_id", lit(True).alias(name)) for name, df in sources.items()
    )
    return tagged_parties.groupBy("row_id").agg(
        *[count(name).alias(name) for name in sources]
    )
