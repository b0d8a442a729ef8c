"""Generate edge-case test tables by fuzzing valid tables while preserving their key constraints."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq

from docketlake.sources.schemas import ROW_KEYS
from tests.support import write_tables

# Key columns are left unchanged. Non-nullable columns may take another row's value but are never set to null.
KEY_COLUMNS = {
    **{name: [key] for name, key in ROW_KEYS.items() if name != "distribution"},
    "file_load_metadata": ["load_id", "file_name"],
    "dataset": ["dataset_id", "source_identifier"],
    "intake_files": ["file_name"],
    "case_types": ["case_type", "subtype"],
    "metadata_submission": ["submission_id"],
    "catalog_inventory": [
        "crawled_on",
        "database_name",
        "schema_name",
        "table_name",
        "column_name",
    ],
    "query_log": ["query_id"],
    "lineage_request": ["request_id"],
}
NOT_NULL_COLUMNS = {
    "intake_files": ["content", "modified_at"],
    "governance_entity": ["kind"],
    "dataset": [
        "title",
        "created_at",
        "updated_at",
        "is_sensitive",
        "harvest_timestamp",
    ],
    "dataset_link": ["kind", "entity_id"],
    "access_audit": ["kind", "recorded_on", "status"],
    "dataset_lineage": ["lineage_type", "recorded_on"],
    "metadata_submission": ["submitted_at"],
    "catalog_inventory": ["table_kind", "data_type"],
}
REDELIVERED_TABLES = ("metadata_submission", "query_log")


def write_fuzzed_tables(source_dir: Path, target_dir: Path, seed: int) -> str:
    """Write fuzzed copies of the source tables.

    Randomly inject nulls and alter strings at any nesting depth, copy values between rows, and drop or
    duplicate list elements. Duplicate some rows of ``REDELIVERED_TABLES`` to simulate redelivery.
    """
    rng = random.Random(seed)

    def fuzz_value(value):
        if value is None or rng.random() < 0.06:
            return None
        if isinstance(value, dict):
            return {
                field: fuzz_value(field_value) for field, field_value in value.items()
            }
        if isinstance(value, list):
            return [
                fuzz_value(element)
                for element in value
                for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
            ]
        if isinstance(value, str) and rng.random() < 0.08:
            return rng.choice(
                ["", "NA", " ", f" {value}", value.upper(), value.lower()]
            )
        return value

    def fuzz_cell(table_name, column, row, rows):
        if column in KEY_COLUMNS[table_name]:
            return row[column]
        value = (rng.choice(rows) if rng.random() < 0.15 else row)[column]
        return (
            value
            if column in NOT_NULL_COLUMNS.get(table_name, ())
            else fuzz_value(value)
        )

    tables = {}
    for table_name in KEY_COLUMNS:
        source_rows = pq.read_table(source_dir / f"{table_name}.parquet").to_pylist()
        unique_rows = list(
            {
                tuple(row[column] for column in KEY_COLUMNS[table_name]): row
                for row in source_rows
            }.values()
        )
        fuzzed_rows = [
            {column: fuzz_cell(table_name, column, row, unique_rows) for column in row}
            for row in unique_rows
        ]
        fuzzed_rows += fuzzed_rows[::4] if table_name in REDELIVERED_TABLES else []
        tables[table_name] = rng.sample(fuzzed_rows, len(fuzzed_rows))
    return write_tables(target_dir, **tables)
