"""Independent DuckDB SQL reference implementations of the queries over the input tables.

Each file is named after its query. ``${name}`` expands to the relation in ``shared/name.sql``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def query_names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    filenames = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def statement(query_name: str) -> str:
    """Load a query's SQL statement with its shared relations expanded."""
    return expand_shared_relations((_SQL_DIR / f"{query_name}.sql").read_text("utf-8"))


def expand_shared_relations(sql: str) -> str:
    """Replace each ``${name}`` placeholder with its shared relation as a subquery."""

    def render_subquery(match: re.Match) -> str:
        return f"(\n{statement(f'shared/{match[1]}')})"

    return re.sub(r"\$\{(\w+)\}", render_subquery, sql)
