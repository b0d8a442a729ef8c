"""Strict parsing of JSON columns that contain either a single value or an array."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, regexp_replace, when

from docketlake.functions.text import NA_MARKER

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"
_END_MARKER = "end_5f0c1d7e9b"
_NUMBER_MARKER = "number_5f0c1d7e9b"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``value`` to ``name`` within ``body``, evaluating it only once.

    A temporary column would not work: predicate pushdown inlines its expression at every reference.
    """
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def _json_elements_sql(json_expr: str, element_type: str = "string") -> str:
    """Build the SQL for ``with_json_elements``. It also yields null if an element is not of ``element_type``.

    Spark stops parsing after the first value and would accept trailing text. To detect that, a null and an
    end marker are appended, and the input is valid only if they are parsed directly after a single value.
    """
    is_array = r"startswith(trim(LEADING ' \t\r\n' FROM _text), '[')"
    wrapped = f"""
        CASE WHEN _text IN ('', '{NA_MARKER}') THEN NULL
             WHEN {is_array} THEN '{{"found":[' || _text || ',null],"{_END_MARKER}":true}}'
             ELSE '{{"found":[[' || _text || '],null],"{_END_MARKER}":true}}' END"""
    schema = f"found array<array<{element_type}>>, {_END_MARKER} boolean, fault string"
    validated = f"""
        CASE WHEN _parsed.{_END_MARKER} AND _parsed.fault IS NULL
                  AND array_size(_parsed.found) = 2 AND get(_parsed.found, 1) IS NULL
                  AND (array_size(get(_parsed.found, 0)) = 1 OR {is_array})
             THEN get(_parsed.found, 0) END"""
    return _let(
        "_text",
        json_expr,
        _let(
            "_parsed",
            f"from_json({wrapped}, '{schema}', {_STRICT_JSON_OPTIONS})",
            validated,
        ),
    )


def with_json_elements(df: DataFrame, output_col: str, json_col: str) -> DataFrame:
    """Parse ``json_col`` into the array ``output_col``. A non-array value becomes a single-element array.

    The result is null if the input is missing or is not exactly one JSON value.
    """
    return df.withColumn(output_col, expr(_json_elements_sql(json_col)))


def with_json_objects(
    df: DataFrame, output_col: str, json_col: str, keys: Sequence[str]
) -> DataFrame:
    """Parse like ``with_json_elements``, but into structs with the given keys. Non-object elements become null.

    Duplicate keys keep the last value. Nested values become compact JSON, and numbers keep their text at any depth.
    """
    struct_type = f"struct<{', '.join(f'`{key}` string' for key in keys)}>".replace(
        "'", r"\'"
    )

    # Spark parses decimals as doubles, turning 12345678.90 into 1.23456789E7. If the input may contain a
    # decimal, quote its numbers and wrap them in markers so the parser preserves them.
    prefix_pattern = rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+)'
    number_pattern = rf"{prefix_pattern}({_NUMBER_PATTERN})(?=\s*+[,\]}}])"
    marked_json = regexp_replace(
        json_col, number_pattern, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )
    may_have_decimal = col(json_col).rlike(
        r"[:,\[]\s*+(?:-|\d++[.eE])[\d.eE+-]*+\s*+[,\]}]"
    )
    df = df.withColumn(
        "_json", when(may_have_decimal, marked_json).otherwise(col(json_col))
    )

    # Fall back to per-element parsing only for inputs with non-object elements. Blanking string literals
    # distinguishes a real object from a string that contains a serialized one.
    blanked_elements = _json_elements_sql(
        f"""regexp_replace(_json, r'{_STRING_PATTERN}', '""')"""
    )
    parse_element = f"(_element, _outline) -> if(startswith(_outline, '{{'), from_json(_element, '{struct_type}'), NULL)"
    fallback = (
        f"zip_with({_json_elements_sql('_json')}, {blanked_elements}, {parse_element})"
    )
    restored = f"if(contains(_json, '{_NUMBER_MARKER}'), transform(_objects, _object -> {_restore_numbers_sql(keys)}), _objects)"
    objects = _let(
        "_objects",
        f"coalesce({_json_elements_sql('_json', struct_type)}, {fallback})",
        restored,
    )
    return df.withColumn(output_col, expr(objects)).drop("_json")


def _restore_numbers_sql(keys: Sequence[str]) -> str:
    """Build SQL that strips the number markers from the fields of ``_object``, restoring the original numbers."""
    marked_fields = ", ".join(f"_object.`{key}`" for key in keys)
    unquoted = f"""replace(replace(_value, '"{_NUMBER_MARKER}'), '{_NUMBER_MARKER}"')"""
    values = f"transform(array({marked_fields}), _value -> replace({unquoted}, '{_NUMBER_MARKER}'))"
    fields = ", ".join(f"_values[{index}] AS `{key}`" for index, key in enumerate(keys))
    return f"if(_object IS NULL, NULL, {_let('_values', values, f'struct({fields})')})"
