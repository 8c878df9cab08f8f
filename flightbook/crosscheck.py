"""DuckDB reference queries for validating job results against a second engine.

Each package keeps its SQL files in a `crosscheck` folder. They read the input tables by name and
favour readability over performance. A file can depend on others in two ways:

- A `-- uses: a, b` line includes those files as CTEs.
- `<<a>>` inlines that file as a subquery, evaluated against the tables in scope at that point. This
  is how the warehouse's rules are applied to merged or freshly staged inputs.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/crosscheck/*.sql"))
}


def has_crosscheck(name: str) -> bool:
    return name in _SQL_FILES


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for dependencies in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            ctes |= _load_with_dependencies(dependency)
    return ctes | {
        name: re.sub(
            r"<<(\w+)>>", lambda match: f"({build_crosscheck_sql(match[1])})", sql
        )
    }


def build_crosscheck_sql(name: str) -> str:
    """Build a self-contained query from the named SQL file and its dependencies."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
