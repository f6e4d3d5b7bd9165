"""Reference SQL specs for the queries, used to verify results on a single machine with DuckDB.

Each package keeps them in its `sql/` folder, one file per result. They are written for clarity
rather than speed, and share no code with the Spark jobs. A first line such as
`-- uses: dim_well, fact_ingredients` declares a spec's dependencies.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _find_spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_spec(name: str) -> bool:
    """Return whether a result has a SQL spec."""
    return name in _find_spec_files()


def read_spec(name: str) -> str:
    """Read a single spec's SQL, which expects its dependencies to exist as tables."""
    return _find_spec_files()[name].read_text(encoding="utf-8").strip()


def resolve_spec_dependencies(name: str) -> list[str]:
    """Return a spec's transitive dependencies in topological order."""
    first_line = read_spec(name).partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES_PREFIX).split(",")
        if first_line.startswith(_USES_PREFIX)
        else []
    )
    ordered_deps = [
        spec
        for dep in map(str.strip, direct_deps)
        for spec in (*resolve_spec_dependencies(dep), dep)
    ]
    return list(dict.fromkeys(ordered_deps))


def spec_sql(name: str) -> str:
    """Build a single query over the raw tables, with the spec and its dependencies as CTEs."""
    ctes = [
        f"{spec} AS MATERIALIZED (\n{read_spec(spec)}\n)"
        for spec in (*resolve_spec_dependencies(name), name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
