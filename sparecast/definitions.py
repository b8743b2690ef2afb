"""Reference DuckDB SQL definitions of the job outputs, used to validate the Spark code independently.

Each ``<name>.sql`` file alongside the jobs selects from the input tables and from other definitions,
which it declares as dependencies in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

PACKAGES = ("sparecast.plans", "sparecast.streaming")


@cache
def definitions() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by name."""
    paths = (
        path for package in PACKAGES for path in (files(package) / "sql").iterdir()
    )
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8")
        for path in paths
        if path.name.endswith(".sql")
    }


def build_sql(name: str) -> str:
    """Build a self-contained query for a definition, with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{definitions()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return a definition's transitive dependencies in topological order, followed by the definition itself."""
    match = re.search(r"^-- uses: (.+)$", definitions()[name], re.MULTILINE)
    upstream = [
        dep
        for direct_dep in (match[1].split(", ") if match else ())
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*upstream, name]))
