"""Reference implementations of the queries in DuckDB SQL, used to test the Spark jobs.

The statements are in the ``sql`` folders next to the jobs. A ``-- uses: a, b`` directive exposes ``a.sql``
and ``b.sql`` as CTEs with those names, and ``-- inline: a`` expands to the full definition of ``a``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    header = re.search(r"^-- uses: (.+)$", _SQL_FILES[name].read_text(), re.MULTILINE)
    direct_deps = header[1].split(", ") if header else []
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in [*_resolve_dependencies(direct_dep), direct_dep]
        )
    )


def definition(name: str) -> str:
    """Build a self-contained SQL statement that depends only on the input tables."""
    statement = re.sub(
        r"-- inline: (\w+)",
        lambda match: definition(match[1]),
        _SQL_FILES[name].read_text(),
    )
    ctes = ",\n".join(
        f"{dep} AS (\n{_SQL_FILES[dep].read_text()})"
        for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement
