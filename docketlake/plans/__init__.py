"""Jobs and reports, organized by domain.

Each domain's ``queries`` module exposes them as ``query(spark, data_dir)`` over a directory of tables or a
warehouse. Queries that write results use a temporary warehouse and leave ``data_dir`` unchanged.
"""

from datetime import datetime

# Default as-of timestamp for queries, fixed so that results are reproducible.
AS_OF = datetime(2024, 2, 1)
