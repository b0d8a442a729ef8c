"""Helpers for running vectorised Python over text columns in size-limited Arrow batches."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate size of the Arrow batches that Spark sends to Python workers.
BATCH_BYTES = 4 << 20
# Batches are processed in slices whose arrays fit in the CPU cache. A text is never split across slices.
SLICE_BYTES = 512 << 10

Columns = Mapping[str, Any]


def text_or_empty(name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def as_list(texts: pa.Array | pa.ChunkedArray) -> list:
    """Convert a string or binary array to a list. For short values, this is ten times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert non-null strings to a list of UTF-8 byte strings."""
    return as_list(texts.cast(pa.large_binary()))


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a schema such as ``doc_id long, text string``. Parsing one needs the session."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from lists, NumPy arrays or Arrow arrays."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous slices of ``texts``, each covering at most ``target_bytes`` plus one text."""
    sizes = pc.binary_length(texts).to_numpy()
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // target_bytes)) + 1
    )
    return itertools.starmap(
        slice, itertools.pairwise([0, *split_points.tolist(), len(texts)])
    )


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Columns],
    output_ddl: str,
    *,
    sliced: bool = True,
) -> DataFrame:
    """Add the ``output_ddl`` columns by applying ``compute`` to ``source``. Other columns stay in the JVM."""
    schema = arrow_schema(output_ddl)

    @arrow_udf(StructType.fromDDL(output_ddl))
    def compute_batch(values: pa.Array) -> pa.Array:
        # Workers are reused across tasks, and Arrow's allocator would retain the memory of its largest batch.
        pa.default_memory_pool().release_unused()
        chunks = (
            [values[chunk_slice] for chunk_slice in slices(values)]
            if sliced
            else [values]
        )
        return pa.concat_arrays(
            [record_batch(compute(chunk), schema).to_struct_array() for chunk in chunks]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    temp_col = f"computed_{uuid.uuid4().hex}"
    struct_df = limit_batch_size(df).withColumn(
        temp_col, compute_batch.asNondeterministic()(source)
    )
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in schema.names}
    ).drop(temp_col)


def map_batches(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterable[Columns]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``compute`` to each Arrow batch and return the rows it yields, with schema ``output_ddl``."""
    schema = arrow_schema(output_ddl)

    def compute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            record_batch(columns, schema)
            for batch in batches
            for columns in compute(batch)
        )

    return limit_batch_size(df).mapInArrow(compute_partition, output_ddl)


def limit_batch_size(df: DataFrame) -> DataFrame:
    """Set the session's Arrow batch size limit to ``BATCH_BYTES`` and return ``df`` unchanged."""
    df.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )
    return df
