"""Parse defendants and plaintiffs from JSON strings that hold either one object or an array of objects."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    lit,
    posexplode_outer,
    when,
)

from docketlake.functions.dates import parse_date
from docketlake.functions.text import null_if_missing
from docketlake.operators.json_columns import with_json_elements, with_json_objects

SIDES = ("defendant", "plaintiff")

# Maps each party column to its JSON key. Downstream consumers of the party tables expect
# the claimed amount in address_ln2.
PARTY_KEYS = {
    "name": "Name",
    "city": "City",
    "state": "State",
    "zip": "Zip Code",
    "address": "Address",
    "address_ln1": "Address1",
    "address_ln2": "Amount",
    "party_num": "Party No.",
    "role": "Party Type",
    "org_name": "Business or Organization Name",
    "removal_date": "Removal Date",
}


def unpivot_party_sides(df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Unpivot the two party columns into ``side`` (the column name) and ``party_json`` (its value)."""
    stack_args = ", ".join(f"'{side}', {side}" for side in SIDES)
    return df.selectExpr(
        *keep_columns, f"stack({len(SIDES)}, {stack_args}) AS (side, party_json)"
    )


def parse_parties(
    df: DataFrame,
    column: str,
    keep_columns: Sequence[str],
    json_keys: Mapping[str, str] = PARTY_KEYS,
) -> DataFrame:
    """Return ``keep_columns`` and the parsed ``parties`` array, which is null for missing or malformed JSON."""
    return with_json_objects(
        df.select(*keep_columns, column), "parties", column, list(json_keys.values())
    ).drop(column)


def explode_parties(parsed: DataFrame) -> DataFrame:
    """Explode ``parties`` into a 1-based ``position`` and a ``party``. A non-array JSON value yields one row."""
    # A plain explode would make Spark add a filter for empty arrays first, parsing every JSON string a second time.
    exploded = parsed.select(
        "*", posexplode_outer("parties").alias("position", "party")
    ).drop("parties")
    return exploded.dropna(subset="position").withColumn(
        "position", col("position") + 1
    )


def flatten_party_struct(
    exploded: DataFrame, json_keys: Mapping[str, str] = PARTY_KEYS
) -> DataFrame:
    """Flatten the ``party`` struct into one column per JSON key."""
    flattened = exploded.selectExpr(
        "*", *[f"party.`{key}` AS {name}" for name, key in json_keys.items()]
    )
    return flattened.drop("party").withColumn(
        "removal_date", parse_date("removal_date", month_first=True)
    )


def extract_parties(
    df: DataFrame,
    column: str,
    keep_columns: Sequence[str],
    json_keys: Mapping[str, str] = PARTY_KEYS,
) -> DataFrame:
    """Return one typed row per party in the JSON ``column``. Parses each string once and requires no shuffle."""
    return flatten_party_struct(
        explode_parties(parse_parties(df, column, keep_columns, json_keys)), json_keys
    )


def profile_json_shapes(source: DataFrame) -> DataFrame:
    """Count rows and parties by load, side and JSON shape."""
    shape = (
        when(null_if_missing("party_json").isNull(), "missing")
        .when(col("length").isNull(), "invalid")
        .when(col("length") == 0, "empty_array")
        .when(col("party_json").rlike(r"\A\s*\["), "array")
        .when(col("party_json").rlike(r"\A\s*\{"), "object")
        .otherwise("scalar")
    )
    return (
        with_json_elements(
            unpivot_party_sides(source, ["load_id"]), "elements", "party_json"
        )
        .withColumn("length", array_size("elements"))
        .groupBy("load_id", "side", shape.alias("shape"))
        .agg(
            count("*").alias("row_count"),
            F.sum(coalesce("length", lit(0))).alias("parties"),
        )
    )
