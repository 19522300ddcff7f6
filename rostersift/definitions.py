"""Reference SQL definitions of the queries.

Each ``.sql`` file is stored next to its query's code and is written for DuckDB, so the tests can
compare two independent engines. A ``{{name}}`` placeholder expands to ``name.sql`` as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def definition_files() -> dict[str, Path]:
    """Return the package's SQL files by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def build_sql_definition(name: str) -> str:
    """Return the named definition as one self-contained statement over the input tables."""
    template = definition_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{build_sql_definition(match[1])})",
        template,
    )
