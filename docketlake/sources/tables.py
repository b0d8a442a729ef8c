"""A read-only folder of Parquet tables."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from docketlake.operators.frames import empty_table
from docketlake.session import configure
from docketlake.sources.filesystem import Folder, escape_glob
from docketlake.sources.schemas import SCHEMAS

# This table only exists after a metadata load has added distributions to datasets.
OPTIONAL_TABLES = ("distribution",)

STREAM_BATCH_BYTES = 64 << 30


class Tables(Protocol):
    """Protocol for looking up tables by name, satisfied by ``TableFolder``, ``Warehouse`` and dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...

    def __contains__(self, name: str, /) -> bool: ...


class TableFolder:
    """Reader for tables stored at ``<path>/<name>.parquet``, each a single file or a folder of files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.path = str(path).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        if name in OPTIONAL_TABLES and name not in self:
            return empty_table(self.spark, SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            escape_glob(f"{self.path}/{name}.parquet")
        )

    def __contains__(self, name: str) -> bool:
        return name in SCHEMAS and Folder(self.spark, self.path).has(f"{name}.parquet")

    def names(self) -> list[str]:
        """List the tables in ``SCHEMAS`` that exist in the folder."""
        entries = set(Folder(self.spark, self.path).names())
        return [name for name in SCHEMAS if f"{name}.parquet" in entries]

    def stream(self, name: str, batch_bytes: int = STREAM_BATCH_BYTES) -> DataFrame:
        """Read the table as a file stream, in micro-batches of about ``batch_bytes``."""
        # The file stream source rejects a single-file path but accepts a glob that matches one file.
        pattern = f"{escape_glob(self.path)}/{{{name}.parquet}}"
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(pattern)
        )
