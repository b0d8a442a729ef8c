"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import csv
import io
import itertools
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from docketlake.definitions import definition
from docketlake.sources.filesystem import Folder
from docketlake.sources.schemas import RECORD_COLUMNS, SCHEMAS


def make_arrow_table(table_name: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Columns missing from a record are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    assert {column for record in records for column in record} <= set(schema.names)
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, table_name: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the tables as Parquet files in a directory that queries can read, and return its path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, records in tables.items():
        pq.write_table(
            make_arrow_table(table_name, records), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def make_records(columns: str, *rows: tuple, **defaults) -> list[dict]:
    """Build records for ``write_tables`` from space-separated column names, row tuples and shared defaults."""
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_all_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Call ``write_tables``, writing an empty table for each input that is not provided."""
    input_tables = """
        intake_files source_data case_types file_load_metadata governance_entity dataset dataset_link access_audit
        dataset_lineage lineage_request metadata_submission catalog_inventory query_log"""
    return write_tables(data_dir, **(dict.fromkeys(input_tables.split(), []) | tables))


def assert_rows(actual: DataFrame, *expected: tuple) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert sorted(map(tuple, actual.collect()), key=repr) == sorted(expected, key=repr)


def make_court_csv(*rows: dict, header: str = "header", missing: str = "NA") -> str:
    """Build the CSV content of a court file."""
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [row.get(name, missing) for name in RECORD_COLUMNS] for row in rows
    )
    return f"{header}\r\n{buffer.getvalue()}"


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_publish(number: int) -> Iterator[None]:
    """Fail a job after it has written its data, just before its ``number``-th publish."""
    original_publish = Folder.publish_text
    call_counter = itertools.count(1)

    def publish_or_fail(*args) -> None:
        if next(call_counter) == number:
            raise SimulatedJobFailure
        original_publish(*args)

    with mock.patch.object(Folder, "publish_text", publish_or_fail), pytest.raises(
        (SimulatedJobFailure, StreamingQueryException)
    ):
        yield


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values, sorted with nulls first."""
    return [row[0] for row in df.select(column).sort(column).collect()]


def pairs(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    rows = df.select(key_column, value_column).collect()
    assert len(rows) == len({row[0] for row in rows})
    return dict(map(tuple, rows))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles use a relative tolerance."""
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema.simpleString() == expected_schema.simpleString()

    def to_sorted_rows(arrow_table: pa.Table) -> list[list]:
        rows = [list(row.values()) for row in arrow_table.to_pylist()]
        return sorted(
            rows,
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )

    def values_match(left, right) -> bool:
        are_doubles = isinstance(left, float) and isinstance(right, float)
        return math.isclose(left, right, rel_tol=1e-9) if are_doubles else left == right

    actual_rows = to_sorted_rows(actual.toArrow())
    expected_rows = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_reference_sql(
    actual: DataFrame, query_name: str, data_dir: str
) -> None:
    assert_same_table(
        actual, connect_duckdb(data_dir).sql(definition(query_name)).to_arrow_table()
    )
