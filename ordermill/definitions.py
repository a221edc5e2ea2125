"""Reference SQL definitions of the reports, used as documentation and to validate the Spark jobs.

Each package stores them in its ``sql`` folder. They run in DuckDB against the raw tables and are
not optimised for speed. ``{{name}}`` expands to another definition as a subquery, and
``{{name typed_orders=merged_orders}}`` does the same with some of its inputs overridden.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{\{(\w+)((?:\s+\w+=\w+)*)\}\}")


def load_definition(name: str, **overrides: str) -> str:
    """Load the definition ``name`` as a self-contained SQL statement."""
    paths = list(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"expected one definition named {name}, found {len(paths)}")
    return expand_placeholders(paths[0].read_text(encoding="utf-8"), **overrides)


def expand_placeholders(sql: str, **overrides: str) -> str:
    """Replace each placeholder in ``sql`` with the definition it references."""

    def render_subquery(match: re.Match[str]) -> str:
        name, inline_overrides = match.groups()
        if name in overrides:
            return f"({load_definition(overrides[name])})"
        merged_overrides = overrides | dict(
            pair.split("=") for pair in inline_overrides.split()
        )
        return f"({load_definition(name, **merged_overrides)})"

    return _PLACEHOLDER.sub(render_subquery, sql)
