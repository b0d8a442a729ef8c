"""Default values for columns omitted from new rows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from docketlake.functions.dates import timestamp_literal
from docketlake.functions.hashing import derived_uuid
from docketlake.operators.merge import with_defaults
from docketlake.plans.governance.model import AUDIT, ENTITY, LINK
from docketlake.sources.schemas import ROW_KEYS

DEFAULT_TAG_TYPE = "keyword"


@dataclass(frozen=True)
class RunDefaults:
    """Column defaults for one run. The run timestamp and warehouse version keep generated ids unique across runs."""

    now: datetime
    version: int

    def fill(
        self,
        df: DataFrame,
        table: str,
        kind: str | None,
        key_columns: list[Column | str],
    ) -> DataFrame:
        """Add defaults for missing columns, including ``kind`` and an id derived from ``key_columns``."""
        now = timestamp_literal(self.now)
        defaults = {
            (ENTITY, "agency"): {"created_at": now, "updated_at": now},
            (ENTITY, "tag"): {"tag_type": DEFAULT_TAG_TYPE},
            (ENTITY, "policy"): {"created_at": now},
            (ENTITY, "permissible_use"): {"requires_approval": False},
            ("dataset", None): {
                "created_at": now,
                "updated_at": now,
                "harvest_timestamp": now,
                "is_sensitive": False,
            },
            ("distribution", None): {"created_at": now},
            (LINK, "tag"): {"tag_source": "data_gov", "assigned_on": now},
            (LINK, "policy"): {"assigned_on": now},
            (LINK, "security_marking"): {"assigned_on": now},
            (LINK, "governance_role"): {
                "scope": "enterprise",
                "start_date": now.cast("date"),
            },
            (AUDIT, "request"): {"status": "pending", "recorded_on": now},
            (AUDIT, "decision"): {"recorded_on": now},
            ("dataset_lineage", None): {"recorded_on": now},
        }.get((table, kind), {})
        defaults[ROW_KEYS[table]] = derived_uuid(
            lit(f"{table}/{kind}/{self.now}/{self.version}"), *key_columns
        )
        if kind:
            defaults["kind"] = kind
        return with_defaults(df, {name: lit(value) for name, value in defaults.items()})
