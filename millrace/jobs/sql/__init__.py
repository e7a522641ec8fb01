"""DuckDB reference queries over the landed tables that define the output of the relational jobs.

The statements are the executable specification that the jobs are tested against. They require a
UTC session time zone. Shared definitions are in ``views``.
"""

from __future__ import annotations

import re
from importlib import resources
from importlib.resources.abc import Traversable

_SQL_DIR = resources.files(__name__)


def list_statement_names() -> list[str]:
    return _list_sql_names(_SQL_DIR)


def load_statement(job: str) -> str:
    """Load a job's SQL statement, inlining the shared views it references as CTEs."""
    return _inline_views(_SQL_DIR / f"{job}.sql")


def _list_sql_names(directory: Traversable) -> list[str]:
    filenames = (file.name for file in directory.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def _inline_views(file: Traversable) -> str:
    query = file.read_text()
    views_dir = _SQL_DIR / "views"
    view_names = [
        name for name in _list_sql_names(views_dir) if re.search(rf"\b{name}\b", query)
    ]
    ctes = ", ".join(
        f"{name} AS (\n{_inline_views(views_dir / f'{name}.sql')})"
        for name in view_names
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n" if view_names else query
