"""Transactional table storage: Parquet folders tracked by a versioned manifest.

Overwriting Parquet in place loses the table if the job fails mid-write, and cannot update two tables
atomically. Instead, every write goes to a new folder and is committed when the next manifest version
references it. Nothing is deleted, so a DataFrame remains a snapshot of the table as of its creation.
Only one application may write to a warehouse at a time.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, struct
from pyspark.sql.types import StructType

from docketlake.functions.text import all_of
from docketlake.operators.frames import (
    conform_to_schema,
    empty_table,
    union_all,
    write_parquet,
)
from docketlake.session import configure, run_concurrently, new_scratch_path
from docketlake.sources.filesystem import Folder, escape_glob
from docketlake.sources.schemas import SCHEMAS
from docketlake.sources.tables import TableFolder

_MANIFEST_FOLDER = "manifests"

# SQL expression for the integer partition key of each partitioned table.
PARTITION_EXPRESSIONS = {"source_data": "load_id DIV 64"}


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``."""

    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class ReplaceKeys:
    """Upsert ``rows``, replacing all existing rows with the same ``key`` without rewriting the rest.

    ``keys`` explicitly lists the key values to replace, so that keys with no new rows can be deleted.
    """

    rows: DataFrame
    key: Sequence[str]
    keys: DataFrame | None = None


Change = Replace | Append | ReplaceKeys


@dataclass(frozen=True)
class _ManifestEntry:
    """A table's manifest entry: its base table folder and all subsequent writes."""

    schema: str
    base: str | None = None
    row_folders: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    replaced_key_folders: list[str] = field(default_factory=list)
    partition: str | None = None


class Warehouse:
    """Tables under ``root``. A new warehouse starts as a shallow clone of ``base``, a table folder or warehouse."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = configure(spark)
        self.root = Folder(spark, str(root)).full_path()
        self.counters: dict[str, int] = {}
        self._tables: dict[str, _ManifestEntry] = {}
        self._writing = threading.Lock()
        self._in_transaction = ContextVar("in_transaction", default=False)
        self._manifests = Folder(spark, f"{self.root}/{_MANIFEST_FOLDER}")
        file_names = self._manifests.names() if self._manifests.exists() else []
        self.version = max(
            (
                int(name.removesuffix(".json"))
                for name in file_names
                if name.endswith(".json")
            ),
            default=0,
        )
        if self.version:
            manifest = json.loads(self._manifests.read_text(f"{self.version}.json"))
            self.counters = manifest["counters"]
            self._tables = {
                name: _ManifestEntry(**entry)
                for name, entry in manifest["tables"].items()
            }
        elif base:
            base_tables = open_tables(spark, Folder(spark, str(base)).full_path())
            if isinstance(base_tables, Warehouse):
                self._tables = base_tables._tables
                self.counters = base_tables.counters
            else:
                self._tables = {
                    name: _ManifestEntry(SCHEMAS[name], base_tables.path)
                    for name in base_tables.names()
                }

    @classmethod
    def scratch(cls, spark: SparkSession, base: str | None = None) -> Warehouse:
        """Create a warehouse in the shared folder, for running a job without modifying its input."""
        return cls(spark, new_scratch_path(spark, "warehouse"), base)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def __getitem__(self, name: str) -> DataFrame:
        """Return the table's current snapshot. An input table that was never written is empty."""
        if name not in self._tables:
            return empty_table(self.spark, SCHEMAS[name])
        return self._current(name, lit(True))

    def pruned_to(self, name: str, keys: DataFrame) -> DataFrame:
        """Read the table, pruning partitions that match none of the ``keys``. Pruned files are not opened."""
        entry = self._tables.get(name)
        if entry is None or entry.partition is None:
            return self[name]
        partition_values = [
            row[0]
            for row in keys.selectExpr(entry.partition).dropna().distinct().collect()
        ]
        return self._current(name, col("_partition").isin(partition_values))

    def require(self, *names: str) -> None:
        """Raise ``LookupError`` if a table is missing. Use this where reading it as empty would mask an error."""
        if missing := [name for name in names if name not in self]:
            raise LookupError(f"{self.root} has no table {', '.join(missing)}.")

    def write(self, **changes: Change) -> dict[str, int]:
        """Apply changes to the named tables atomically and return the number of rows written to each."""
        with self.transaction():
            writes = {
                name: partial(self._write_table, name, change)
                for name, change in changes.items()
            }
            results = run_concurrently(self.spark, writes)
            self._tables.update({name: entry for name, (entry, _) in results.items()})
        return {name: row_count for name, (_, row_count) in results.items()}

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit writes and counters atomically on exit, or roll them back on failure.

        A nested transaction joins the outer one. Transactions of separate jobs, such as two streams, run serially.
        """
        if self._in_transaction.get():
            yield
            return
        with self._writing:
            previous_state = (dict(self._tables), dict(self.counters))
            token = self._in_transaction.set(True)
            try:
                yield
                self._publish()
            except BaseException:
                self._tables, self.counters = previous_state
                raise
            finally:
                self._in_transaction.reset(token)

    def compact(self, name: str, max_folders: int = 0) -> None:
        """Compact a table into one folder if it spans more than ``max_folders``."""
        self.require(name)
        if len(self._tables[name].row_folders) > max_folders:
            self.write(**{name: Replace(self[name])})

    def _publish(self) -> None:
        manifest = {
            "tables": {name: asdict(entry) for name, entry in self._tables.items()},
            "counters": self.counters,
        }
        self._manifests.publish_text(
            f"{self.version + 1}.json", json.dumps(manifest, indent=1)
        )
        self.version += 1

    def _current(self, name: str, partition_filter: Column) -> DataFrame:
        entry = self._tables[name]
        dfs = (
            [self._read(entry, entry.row_folders).filter(partition_filter)]
            if entry.row_folders
            else []
        )
        if entry.base:
            dfs.append(
                TableFolder(self.spark, entry.base)[name].withColumn("_write", lit(0))
            )
        df = union_all(dfs)
        if entry.replaced_key_folders:
            replaced_keys = self._read(entry, entry.replaced_key_folders).select(
                struct(*entry.key, "_write").alias("_later")
            )
            keys_match = all_of(
                col(column).eqNullSafe(col(f"_later.{column}")) for column in entry.key
            )
            df = df.join(
                replaced_keys,
                keys_match & (col("_write") < col("_later._write")),
                "left_anti",
            )
        return df.drop("_write", "_partition")

    def _read(self, entry: _ManifestEntry, folders: list[str]) -> DataFrame:
        # This option lets partition discovery treat multiple root folders as one table.
        reader = self.spark.read.option("ignoreInvalidPartitionPaths", "true")
        return reader.schema(f"{entry.schema}, _write int, _partition bigint").parquet(
            *map(escape_glob, folders)
        )

    def _write_table(self, name: str, change: Change) -> tuple[_ManifestEntry, int]:
        entry = self._tables.get(name)
        if entry is None or isinstance(change, Replace):
            entry = _ManifestEntry(
                SCHEMAS.get(name) or change.rows.schema.toNullable().toDDL()
            )
        if not entry.row_folders:
            entry = replace(entry, partition=PARTITION_EXPRESSIONS.get(name))
        sequence_number = len(entry.row_folders) + 1
        folder = f"{self.root}/{name}/{self.version + 1}-{uuid.uuid4().hex}"
        df = conform_to_schema(
            change.rows, StructType.fromDDL(entry.schema)
        ).withColumn("_write", lit(sequence_number))
        partition_columns = (
            {"_partition": expr(entry.partition)} if entry.partition else {}
        )
        row_count = write_parquet(
            df.withColumns(partition_columns),
            folder,
            *partition_columns,
            count=count("*"),
        )["count"]
        entry = replace(entry, row_folders=[*entry.row_folders, folder])
        if isinstance(change, ReplaceKeys) and (entry.base or sequence_number > 1):
            if entry.key not in ([], list(change.key)):
                raise ValueError(
                    f"Rows of {name} are replaced by {entry.key}, not by {list(change.key)}."
                )
            if change.keys is not None:
                folder += "-keys"
                keys = conform_to_schema(change.keys, df.select(*change.key).schema)
                write_parquet(keys.withColumn("_write", lit(sequence_number)), folder)
            entry = replace(
                entry,
                key=list(change.key),
                replaced_key_folders=[*entry.replaced_key_folders, folder],
            )
        return entry, row_count


def open_tables(spark: SparkSession, path: str) -> TableFolder | Warehouse:
    """Open ``path`` as a ``Warehouse`` if it has a manifest folder, otherwise as a ``TableFolder``."""
    return (
        Warehouse(spark, path)
        if Folder(spark, str(path)).has(_MANIFEST_FOLDER)
        else TableFolder(spark, path)
    )
