"""Loader for the DuckDB ``.sql`` equivalents of queries, used to cross-check results.

Each file is named after its query and stored next to the query's module. A ``{name}`` placeholder
expands to the statement in the package's ``name.sql`` file.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def get_sql_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def load_query_sql(query: Callable) -> str:
    """Load the SQL equivalent of ``query``, which reads from views named after the datasets."""
    return _expand_includes(get_sql_path(query))


def _expand_includes(path: Path) -> str:
    def resolve_include(match: re.Match) -> str:
        (include_path,) = PACKAGE_DIR.rglob(f"{match[1]}.sql")
        return f"(\n{_expand_includes(include_path)})"

    return re.sub(
        r"\{([a-z_]{3,})\}", resolve_include, path.read_text(encoding="utf-8")
    )
