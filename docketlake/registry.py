"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from docketlake.plans.catalog import queries as catalog
from docketlake.plans.court import queries as court
from docketlake.plans.governance import queries as governance
from docketlake.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (court, governance, catalog, streaming)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}


def run_query(
    name: str, spark: SparkSession, data_dir: str, now: datetime
) -> DataFrame:
    """Run the named query, passing ``now`` if it declares that parameter."""
    query = QUERIES[name]
    return (
        query(spark, data_dir, now=now)
        if "now" in inspect.signature(query).parameters
        else query(spark, data_dir)
    )
