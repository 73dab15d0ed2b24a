"""Reference SQL definitions of the reports, for documentation and cross-checking on sample data.

Each ``NAME.sql`` file in a package contains one DuckDB query over the input tables. A
``-- uses: a, b`` line declares the other definitions it depends on.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def read_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Read all SQL definitions in this package and ``extra_dirs``, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in sorted(directory.rglob("*.sql"))
    }


def build_standalone_sql(name: str, definitions: Mapping[str, str]) -> str:
    """Build a single SQL statement for a definition, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{definitions[cte_name]})"
        for cte_name in _resolve_dependencies(name, definitions)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, definitions: Mapping[str, str]) -> list[str]:
    direct_deps = [
        dep.strip()
        for line in USES_PATTERN.findall(definitions[name])
        for dep in line.split(",")
    ]
    all_deps = [
        resolved
        for dep in direct_deps
        for resolved in _resolve_dependencies(dep, definitions)
    ]
    return list(dict.fromkeys([*all_deps, name]))
