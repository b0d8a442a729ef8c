"""Validation of primary key, unique, not-null and foreign key constraints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json, when

from docketlake.functions.text import all_of
from docketlake.operators.frames import join_null_safe, union_all
from docketlake.sources.tables import Tables

PRIMARY_KEY = "primary_key"
UNIQUE = "unique"
NOT_NULL = "not_null"
FOREIGN_KEY = "foreign_key"


@dataclass(frozen=True)
class KeyRule:
    """A constraint on one or more columns. A foreign key references the same-named columns of ``parent``.

    Nulls violate primary key and not-null constraints, but satisfy unique and foreign key constraints.
    """

    table: str
    rule: str
    columns: Sequence[str]
    parent: str | None = None

    def labels(self) -> list[Column]:
        label_values = {
            "table_name": self.table,
            "rule": self.rule,
            "column_name": ",".join(self.columns),
        }
        return [lit(text).alias(name) for name, text in label_values.items()]

    def value(self) -> Column:
        """Return the value to validate, which is null if any constrained column is null."""
        is_complete = all_of(col(column).isNotNull() for column in self.columns)
        return when(
            is_complete, True if self.rule == NOT_NULL else struct(*self.columns)
        ).alias("value")


def count_violations(tables: Tables, rules: Sequence[KeyRule]) -> DataFrame:
    """Count ``rows_checked``, ``bad_rows`` and distinct non-null ``bad_values`` for each rule."""

    def summarize_rule(rule: KeyRule) -> DataFrame:
        return _validate_values(tables, rule).select(
            *rule.labels(),
            F.sum("count").alias("rows_checked"),
            F.sum(when(col("is_bad"), col("count"))).alias("bad_rows"),
            count(when(col("is_bad"), col("value"))).alias("bad_values"),
        )

    return union_all(map(summarize_rule, rules)).fillna(0)


def find_violating_rows(tables: Tables, rules: Sequence[KeyRule]) -> DataFrame:
    """Return each invalid ``row`` as JSON, once per rule it violates."""

    def find_rule_violations(rule: KeyRule) -> DataFrame:
        df = tables[rule.table].select(rule.value(), struct("*").alias("row"))
        if rule.rule == NOT_NULL:
            violations = df.filter("value IS NULL")
        else:
            violations = join_null_safe(
                df,
                _validate_values(tables, rule).filter("is_bad"),
                ["value"],
                "left_semi",
            )
        return violations.select(*rule.labels(), to_json("row").alias("row"))

    return union_all(map(find_rule_violations, rules))


def _validate_values(tables: Tables, rule: KeyRule) -> DataFrame:
    """Return each distinct ``value`` with its row ``count`` and an ``is_bad`` violation flag."""
    value_counts = tables[rule.table].groupBy(rule.value()).count()
    is_null = col("value").isNull()
    is_duplicate = col("count") > 1
    if rule.rule == FOREIGN_KEY:
        parent_keys = (
            tables[rule.parent]
            .select(rule.value(), lit(True).alias("has_parent"))
            .distinct()
        )
        return value_counts.join(parent_keys, "value", "left").withColumn(
            "is_bad", ~is_null & col("has_parent").isNull()
        )
    violation_conditions = {
        PRIMARY_KEY: is_null | is_duplicate,
        UNIQUE: ~is_null & is_duplicate,
        NOT_NULL: is_null,
    }
    return value_counts.withColumn("is_bad", violation_conditions[rule.rule])
